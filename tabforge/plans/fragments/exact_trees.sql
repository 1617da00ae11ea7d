-- Grows a tree for each task of `examples` (task, id, x, y, weight), trying every midpoint of every
-- feature at every node: depth 5 for 'regression', else 4, and leaves of five rows or more.
-- Gives `nodes`, and `scored` with each row's output. Rows that weigh 0 are only scored.
placed(task, path, id, x, y, weight, parent_split) AS (
    SELECT task, 'T', id, x, y, weight, NULL::STRUCT(feature INT, cut DOUBLE, gain DOUBLE)
    FROM examples
    UNION ALL (
        WITH impure AS (
            SELECT *, y - sum(weight * y) OVER node / sum(weight) OVER node AS deviation
            FROM placed
            WHERE weight > 0 AND length(path) <= if(task = 'regression', 5, 4)
            WINDOW node AS (PARTITION BY task, path)
            QUALIFY min(y) OVER node < max(y) OVER node
        ),
        by_value AS (
            SELECT task, path, feature, x[feature] AS value, count(*) AS n, sum(weight) AS w,
                sum(weight * deviation) AS moment, sum(weight * deviation ^ 2) AS squares
            FROM (SELECT *, generate_subscripts(x, 1) AS feature FROM impure)
            GROUP BY ALL
        ),
        cuts AS (
            SELECT task, path, feature, (value + lead(value) OVER upwards) / 2 AS cut,
                sum(squares) OVER whole AS error,
                (sum(moment) OVER upwards) ^ 2 * sum(w) OVER whole
                    / (sum(w) OVER upwards * (sum(w) OVER whole - sum(w) OVER upwards)) AS gain
            FROM by_value
            WINDOW whole AS (PARTITION BY task, path, feature), upwards AS (whole ORDER BY value)
            QUALIFY sum(n) OVER upwards BETWEEN 5 AND sum(n) OVER whole - 5
        ),
        ties AS (
            SELECT task, path, {feature: feature::INT, cut: cut, gain: gain} AS split
            FROM cuts
            QUALIFY gain >= max(gain) OVER (PARTITION BY task, path) - 1e-9 * error
        )
        SELECT task, path || if(x[split.feature] <= split.cut, 'L', 'R'), id, x, y, weight, split
        FROM placed
        JOIN (SELECT task, path, min(split) AS split FROM ties GROUP BY ALL) USING (task, path)
    )
),
visited AS (
    SELECT task, path, parent_split, count(*) AS n_rows, avg(y) AS mean_target,
        sum(weight * y) / sum(weight) AS output
    FROM placed
    WHERE weight > 0
    GROUP BY ALL
),
nodes AS (
    SELECT own.* EXCLUDE (parent_split), child.parent_split AS split
    FROM visited own
    LEFT JOIN visited child ON child.task = own.task AND child.path = own.path || 'L'
),
scored AS (
    SELECT task, id, y, weight = 0 AS is_test, output
    FROM placed
    JOIN nodes USING (task, path)
    WHERE split IS NULL
)
