-- Summary statistics of the finite values of each numeric rating column.
WITH numbers AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS x
    FROM (
        SELECT COLUMNS(* EXCLUDE price_category)::DOUBLE FROM game_ratings
        -- A row of nulls changes no statistic, and lets an empty table list its columns.
        UNION ALL BY NAME SELECT NULL AS game_id
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM numbers
GROUP BY column_name
