-- Measures filled with each column's median.
WITH games AS (
    SELECT * REPLACE (
        if(isfinite(popularity_score), popularity_score, NULL) AS popularity_score,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    )
    FROM game_ratings
)
SELECT game_id,
    coalesce(days_available, (SELECT median(days_available) FROM games)) AS days_available,
    coalesce(popularity_score, (SELECT median(popularity_score) FROM games)) AS popularity_score,
    coalesce(start_year, (SELECT median(start_year) FROM games)) AS start_year,
    coalesce(start_month, (SELECT median(start_month) FROM games)) AS start_month,
    coalesce(genre_encoded, (SELECT median(genre_encoded) FROM games)) AS genre_encoded,
    coalesce(is_holiday, (SELECT median(is_holiday) FROM games)) AS is_holiday,
    coalesce(repeat_game, (SELECT median(repeat_game) FROM games)) AS repeat_game,
    coalesce(user_rating, (SELECT median(user_rating) FROM games)) AS user_rating
FROM games
