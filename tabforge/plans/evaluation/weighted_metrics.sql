-- Accuracy and support-weighted scores per run and model.
WITH known AS (
    SELECT *, unnest([0, 1]) AS code
    FROM binary_scores
    WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
),
scores AS (
    SELECT run_id, model_name, code, count(*) FILTER (true_label = code) AS support,
        count(*) FILTER (true_label = code AND predicted_label = code) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted_label = code), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM known
    GROUP BY run_id, model_name, code
)
SELECT run_id, model_name, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
    wavg(p, support) AS weighted_precision, wavg(r, support) AS weighted_recall,
    wavg(f, support) AS weighted_f1
FROM scores
GROUP BY ALL
