-- The test quality of the catalogue's two exact trees.
WITH RECURSIVE
-- include ../fragments/catalogue_tasks.sql
, examples AS (FROM weighted),
-- include ../fragments/exact_trees.sql
, binary_scores AS (
    SELECT 0 AS run_id, task AS model_name, y AS true_label, output AS probability
    FROM scored
    WHERE is_test AND task = 'classification'
),
areas AS (
    -- include ../evaluation/roc_auc.sql
),
thresholds AS (
    -- include ../evaluation/best_threshold.sql
),
judged AS (
    SELECT *, if(is_test AND task = 'regression', y, NULL) AS days FROM scored
)
SELECT task, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    avg((output - days) ^ 2) AS mse, avg(abs(output - days)) AS mae, 1 - mse / var_pop(days) AS r2,
    avg(((output > 0.5)::INT = y)::INT) FILTER (is_test AND task = 'classification') AS accuracy,
    any_value(roc_auc) AS roc_auc, any_value(threshold) AS best_threshold
FROM judged
LEFT JOIN areas ON areas.model_name = task
LEFT JOIN thresholds ON thresholds.model_name = task
GROUP BY task
