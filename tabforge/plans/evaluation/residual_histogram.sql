-- Twenty bins of each run's linear residuals.
WITH observed AS (
    SELECT *, predicted_linear - actual_rating AS x FROM rating_scores
),
binned AS (
    SELECT run_id, min(x) OVER own AS range_min, max(x) OVER own AS range_max,
        if(range_min = range_max, 10, least(floor(20 * (x - range_min) / (range_max - range_min)), 19))
            AS own_bin
    FROM observed
    WHERE isfinite(x)
    WINDOW own AS (PARTITION BY run_id)
)
SELECT run_id, bin_no, range_min, range_max, count(*) FILTER (own_bin = bin_no) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM binned)
GROUP BY ALL
