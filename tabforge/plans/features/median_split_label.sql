-- Whether each popularity score is above the median.
WITH games AS (
    SELECT * REPLACE (
        if(isfinite(popularity_score), popularity_score, NULL) AS popularity_score,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    )
    FROM game_ratings
)
SELECT game_id, (SELECT median(popularity_score) FROM games) AS median_value,
    coalesce(popularity_score > (SELECT median(popularity_score) FROM games), false)::INT AS label
FROM games
