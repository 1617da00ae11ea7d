-- Recall and F1 of the positive class per UTC day and model.
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, model_name, count(*) AS n,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS tp,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS fn,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_1
FROM binary_scores
WHERE true_label IN (0, 1) AND predicted_label IN (0, 1) AND scored_at IS NOT NULL
GROUP BY score_date, model_name
