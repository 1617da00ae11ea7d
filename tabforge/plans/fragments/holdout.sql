-- Splits `labelled` (task, id, x, y) 70/30, within each class for the task 'classification'.
-- Gives `weighted`, in which test rows weigh 0 and the classes of the training rows weigh the same.
strata AS (
    SELECT *, if(task = 'classification', y, 0) AS stratum FROM labelled
),
shares AS (
    SELECT task, stratum, count(*) AS size, sum(size) OVER (PARTITION BY task) AS total,
        (3 * total + 9) // 10 AS places
    FROM strata
    GROUP BY task, stratum
),
quotas AS (
    SELECT task, stratum, size, total - places AS n_train,
        places * size // total + (
            row_number() OVER (PARTITION BY task ORDER BY places * size % total DESC, stratum)
                <= places - sum(places * size // total) OVER (PARTITION BY task)
        )::INT AS quota
    FROM shares
),
weighted AS (
    SELECT task, id, x, y,
        if(row_number() OVER (PARTITION BY task, stratum ORDER BY md5('42:' || id)) <= quota,
            0, greatest(n_train - size + quota, 1))::DOUBLE AS weight
    FROM strata
    JOIN quotas USING (task, stratum)
)
