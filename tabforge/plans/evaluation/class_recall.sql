-- Recall on either class per run and model.
SELECT run_id, model_name,
    count(*) FILTER (true_label = 0) AS n_class_0, count(*) FILTER (true_label = 1) AS n_class_1,
    if(n_class_0 * n_class_1 > 0, avg(1 - predicted_label) FILTER (true_label = 0), 0) AS recall_0,
    if(n_class_0 * n_class_1 > 0, avg(predicted_label) FILTER (true_label = 1), 0) AS recall_1
FROM binary_scores
WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
GROUP BY run_id, model_name
