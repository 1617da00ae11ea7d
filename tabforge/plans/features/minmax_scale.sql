-- Measures scaled to the range 0 to 1.
WITH games AS (
    SELECT * REPLACE (
        if(isfinite(popularity_score), popularity_score, NULL) AS popularity_score,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    )
    FROM game_ratings
)
SELECT game_id,
    (COLUMNS(* EXCLUDE (game_id, price_category))::DOUBLE
        - min(COLUMNS(* EXCLUDE (game_id, price_category))) OVER ())
    / coalesce(nullif(
        max(COLUMNS(* EXCLUDE (game_id, price_category))::DOUBLE) OVER ()
            - min(COLUMNS(* EXCLUDE (game_id, price_category))) OVER (), 0), 1) AS "\0"
FROM games
