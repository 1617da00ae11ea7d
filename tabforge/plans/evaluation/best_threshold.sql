-- The ROC point nearest to perfect classification.
WITH steps AS (
    SELECT run_id, model_name, probability AS threshold,
        sum(true_label) AS positives, sum(1 - true_label) AS negatives
    FROM binary_scores
    WHERE true_label IN (0, 1) AND isfinite(probability)
    GROUP BY ALL
),
kept AS (
    SELECT run_id, model_name, threshold,
        sum(negatives) OVER downwards AS fp, sum(positives) OVER downwards AS tp,
        sum(negatives) OVER curve AS n, sum(positives) OVER curve AS p
    FROM steps
    WINDOW curve AS (PARTITION BY run_id, model_name), downwards AS (curve ORDER BY threshold DESC)
    QUALIFY n > 0 AND p > 0 AND (
        row_number() OVER downwards = 1
        OR lead([positives, negatives]) OVER downwards IS DISTINCT FROM [positives, negatives]
    )
),
points AS (
    SELECT * FROM kept
    UNION ALL
    SELECT DISTINCT run_id, model_name, NULL, 0, 0, n, p FROM kept
)
SELECT run_id, model_name, threshold, fp / n AS fpr, tp / p AS tpr,
    sqrt(fpr ^ 2 + (1 - tpr) ^ 2) AS distance
FROM points
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_name
    ORDER BY fp * fp * p * p + (p - tp) * (p - tp) * n * n, threshold DESC NULLS FIRST
) = 1
