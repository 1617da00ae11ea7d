-- Bias and error per UTC day and rating model.
WITH errors AS (
    SELECT *, prediction - actual_rating AS residual
    FROM rating_scores
    UNPIVOT (prediction FOR model_name IN (
        predicted_linear AS 'linear', predicted_ridge AS 'ridge', predicted_lasso AS 'lasso'
    ))
    WHERE isfinite(prediction) AND isfinite(actual_rating)
)
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, model_name, count(*) AS n,
    avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
    sqrt(avg(residual * residual)) AS rmse
FROM errors
WHERE scored_at IS NOT NULL
GROUP BY ALL
