-- Precision, recall and F1 per run and class, with their means.
WITH known AS (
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
)
SELECT run_id, code::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scores
UNION ALL
SELECT run_id, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT
FROM scores GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY run_id
