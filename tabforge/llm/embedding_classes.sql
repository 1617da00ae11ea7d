-- Each vector's links and the smallest id that they lead to, from all pairs within a label.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable a
    JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
degrees AS (SELECT source AS vec_id, count(*) AS n FROM links GROUP BY source),
reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, target FROM reachable JOIN links ON other = source
)
SELECT vec_id, coalesce(n, 0) AS n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable
LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id, n
