-- The standardised popularity score under five activation curves.
WITH games AS (
    SELECT * REPLACE (
        if(isfinite(popularity_score), popularity_score, NULL) AS popularity_score,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    )
    FROM game_ratings
),
scaled AS (
    SELECT game_id, (popularity_score - avg(popularity_score) OVER ())
        / coalesce(nullif(stddev_pop(popularity_score) OVER (), 0), 1) AS x
    FROM games
)
SELECT game_id, x, if(x < 0, 0, x) AS relu, 1 / (1 + exp(-x)) AS sigmoid, tanh(x) AS tanh_value,
    if(x > 0, x, 0.1 * x) AS leaky_relu, if(x > 0, x, exp(x) - 1) AS elu
FROM scaled
