-- Popular and other listings, overall and in both parts of a stratified split.
WITH labelled AS (
    SELECT coalesce(regexp_matches(lower(genre), 'action|rpg|shooter|fps|adventure'), false)::INT AS label
    FROM giveaways
),
shares AS (
    SELECT label, count(*) AS size, sum(size) OVER () AS total, (3 * total + 9) // 10 AS places
    FROM labelled
    GROUP BY label
),
quotas AS (
    SELECT label, size,
        places * size // total + (
            row_number() OVER (ORDER BY places * size % total DESC, label)
                <= places - sum(places * size // total) OVER ()
        )::INT AS quota
    FROM shares
),
parts AS (
    SELECT unnest(['all', 'test', 'train']) AS subset, label,
        unnest([size, quota, size - quota])::BIGINT AS n_rows
    FROM quotas
)
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY subset) AS percentage
FROM parts
WHERE n_rows > 0
