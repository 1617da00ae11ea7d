-- Each run's regressors and classifier in one table.
WITH errors AS (
    SELECT *, prediction - actual_rating AS residual
    FROM rating_scores
    UNPIVOT (prediction FOR model_name IN (
        predicted_linear AS 'linear', predicted_ridge AS 'ridge', predicted_lasso AS 'lasso'
    ))
    WHERE isfinite(prediction) AND isfinite(actual_rating)
),
known AS (
    SELECT * FROM category_scores WHERE actual_code >= 0 AND predicted_code >= 0
),
classes AS (
    SELECT DISTINCT run_id, unnest([actual_code, predicted_code]) AS code FROM known
),
scores AS (
    SELECT run_id, code, count(*) FILTER (actual_code = code) AS support,
        count(*) FILTER (actual_code = code AND predicted_code = code) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted_code = code), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM known
    JOIN classes USING (run_id)
    GROUP BY run_id, code
),
metrics AS (
    SELECT run_id, model_name, 'regression' AS task, count(*) AS n, avg(residual * residual) AS mse,
        CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT actual_rating) = 1 THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(actual_rating) END AS r2
    FROM errors
    GROUP BY run_id, model_name
    UNION ALL BY NAME
    SELECT run_id, 'logistic' AS model_name, 'classification' AS task, sum(support)::BIGINT AS n,
        sum(hits) / sum(support) AS accuracy, wavg(f, support) AS f1
    FROM scores
    GROUP BY run_id
)
SELECT * FROM metrics
