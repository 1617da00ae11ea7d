-- Training and test games standardised by the training games.
WITH games AS (
    SELECT * REPLACE (
        if(isfinite(popularity_score), popularity_score, NULL) AS popularity_score,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    )
    FROM game_ratings
),
parts AS (
    SELECT * EXCLUDE (price_category, user_rating),
        if(row_number() OVER (ORDER BY md5('42:' || game_id)) <= (3 * count(*) OVER () + 9) // 10,
            'test', 'train') AS split
    FROM games
)
SELECT game_id, split,
    (COLUMNS(* EXCLUDE (game_id, split))
        - avg(COLUMNS(* EXCLUDE (game_id, split))) FILTER (split = 'train') OVER ())
    / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (game_id, split))) FILTER (split = 'train') OVER (), 0), 1)
    AS "\0"
FROM parts
