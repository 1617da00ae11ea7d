-- One row per example with each ensemble's verdict.
WITH scores AS (
    SELECT DISTINCT * REPLACE (if(isfinite(probability), probability, NULL) AS probability)
    FROM binary_scores
    WHERE model_name IN ('random_forest', 'adaboost', 'gradient_boosting')
)
SELECT run_id, example_id, max(true_label) AS true_label,
    any_value(predicted_label) FILTER (model_name = 'random_forest') AS rf_prediction,
    any_value(probability) FILTER (model_name = 'random_forest') AS rf_probability,
    any_value(predicted_label) FILTER (model_name = 'adaboost') AS ada_prediction,
    any_value(probability) FILTER (model_name = 'adaboost') AS ada_probability,
    any_value(predicted_label) FILTER (model_name = 'gradient_boosting') AS gb_prediction,
    any_value(probability) FILTER (model_name = 'gradient_boosting') AS gb_probability,
    avg(probability) AS mean_probability
FROM scores
GROUP BY ALL
