-- Errors and R-squared per run and rating model.
WITH errors AS (
    SELECT *, prediction - actual_rating AS residual
    FROM rating_scores
    UNPIVOT (prediction FOR model_name IN (
        predicted_linear AS 'linear', predicted_ridge AS 'ridge', predicted_lasso AS 'lasso'
    ))
    WHERE isfinite(prediction) AND isfinite(actual_rating)
)
SELECT run_id, model_name, count(*) AS n, avg(residual * residual) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae,
    CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT actual_rating) = 1 THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(actual_rating) END AS r2
FROM errors
GROUP BY run_id, model_name
