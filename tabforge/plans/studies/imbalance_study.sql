-- Class 1's test scores under each remedy, with the neighbours taken from all pairs of rare rows.
WITH RECURSIVE
-- include ../fragments/catalogue_tasks.sql
, given AS (FROM weighted WHERE task = 'classification'),
units AS (
    SELECT list(unit ORDER BY feature) AS units
    FROM (
        SELECT feature, coalesce(nullif(stddev_pop(x[feature]), 0), 1) AS unit
        FROM given, range(1, 8) AS features(feature)
        WHERE weight > 0
        GROUP BY feature
    )
),
rare AS (
    SELECT row_number() OVER (ORDER BY id) - 1 AS no, x FROM given WHERE weight > 0 AND y = 1
),
partners AS (
    SELECT own.no, own.x, other.x AS partner, row_number() OVER (
        PARTITION BY own.no
        ORDER BY list_sum([((own.x[i] - other.x[i]) / units[i]) ^ 2 FOR i IN range(1, 8)]), other.no
    ) AS place
    FROM rare own, rare other, units
    WHERE own.no <> other.no
    QUALIFY place <= 5
),
turns AS (
    SELECT m, unnest(range(if(m > 5, n - 2 * m, 0))) AS j
    FROM (SELECT count(*) AS n, sum(y)::BIGINT AS m FROM given WHERE weight > 0)
),
synthetic AS (
    SELECT ('0x' || md5('42:' || j)[:2])::INT / 256 AS way,
        [x[i] + (partner[i] - x[i]) * way FOR i IN range(1, 8)] AS made
    FROM turns
    JOIN partners ON no = j % m AND place = j // m % 5 + 1
),
examples(task, id, x, y, weight) AS (
    SELECT remedy, id, x, y, if(remedy = 'weights', weight, sign(weight))
    FROM given, unnest(['none', 'weights', 'threshold', 'smote']) AS remedies(remedy)
    UNION ALL
    SELECT 'smote', NULL, made, 1, 1 FROM synthetic
),
-- include ../fragments/exact_trees.sql
, points AS (
    SELECT output AS threshold,
        sum(sum(1 - y)) OVER downwards AS fp, sum(sum(y)) OVER downwards AS tp,
        sum(sum(1 - y)) OVER () AS n, sum(sum(y)) OVER () AS p
    FROM scored
    WHERE task = 'threshold' AND NOT is_test
    GROUP BY output
    WINDOW downwards AS (ORDER BY output DESC)
),
tuned AS (
    SELECT arg_min(threshold, (fp * fp * p * p + (p - tp) * (p - tp) * n * n, -threshold))
    FROM points
),
binary_scores AS (
    SELECT 0 AS run_id, task AS model_name, y AS true_label, output AS probability,
        if(task = 'threshold', output >= (FROM tuned), output > 0.5) AS is_flagged
    FROM scored
    WHERE is_test
),
areas AS (
    -- include ../evaluation/roc_auc.sql
)
SELECT model_name AS remedy,
    (SELECT count(*) FROM examples WHERE task = model_name AND weight > 0) AS n_train,
    count(*) FILTER (is_flagged AND true_label = 1) AS tp,
    count(*) FILTER (is_flagged AND true_label = 0) AS fp,
    count(*) FILTER (NOT is_flagged AND true_label = 1) AS fn,
    count(*) FILTER (NOT is_flagged AND true_label = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, any_value(roc_auc) AS roc_auc
FROM binary_scores
JOIN areas USING (model_name)
GROUP BY model_name
