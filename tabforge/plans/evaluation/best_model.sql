-- The most accurate model of each run, with a grade.
WITH models AS (
    SELECT run_id, model_name, count(*) FILTER (true_label = predicted_label) / count(*) AS accuracy
    FROM binary_scores
    WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY run_id) AS n_models,
    CASE WHEN accuracy > 0.7 THEN 'good' WHEN accuracy > 0.6 THEN 'fair' ELSE 'poor' END AS grade
FROM models
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY accuracy DESC,
        list_position(['random_forest', 'adaboost', 'gradient_boosting'], model_name) NULLS LAST,
        model_name
) = 1
