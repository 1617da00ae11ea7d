-- Each run's linear predictions as shares of one.
WITH scores AS (
    SELECT DISTINCT run_id, game_id, if(isfinite(predicted_linear), predicted_linear, NULL) AS x
    FROM rating_scores
),
powers AS (
    SELECT *, exp(x - max(x) OVER (PARTITION BY run_id)) AS power FROM scores
)
SELECT run_id, game_id, power / sum(power) OVER (PARTITION BY run_id) AS softmax_share
FROM powers
