-- Ten rounds of k-means on integer vectors, from the eight with the smallest hashes.
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids(step, cluster, centroid) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster, point
    FROM points
    QUALIFY cluster < 8
    UNION ALL (
        WITH nearest AS (
            SELECT point,
                   arg_min(cluster, (list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i])
                                               FOR i IN range(1, 65)]), cluster)) AS cluster
            FROM points, centroids
            GROUP BY vec_id, point
        ), sums AS (
            SELECT cluster, i, sum(point[i]) AS total, count(*) AS n
            FROM nearest, range(1, 65) AS components(i)
            GROUP BY cluster, i
        ), means AS (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
            FROM sums
            GROUP BY cluster
        )
        SELECT step + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE step < 10
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i])
                     FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids
    WHERE step = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
