-- Twenty bins of the probability given to the true class.
WITH observed AS (
    SELECT *, probabilities[actual_code::BIGINT + 1] AS x FROM category_scores WHERE actual_code >= 0
),
binned AS (
    SELECT run_id, actual_code, min(x) OVER own AS range_min, max(x) OVER own AS range_max,
        if(range_min = range_max, 10, least(floor(20 * (x - range_min) / (range_max - range_min)), 19))
            AS own_bin
    FROM observed
    WHERE isfinite(x)
    WINDOW own AS (PARTITION BY run_id, actual_code)
)
SELECT run_id, actual_code, bin_no, range_min, range_max, count(*) FILTER (own_bin = bin_no) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM binned)
GROUP BY ALL
