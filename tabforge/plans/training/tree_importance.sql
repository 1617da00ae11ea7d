-- Each feature's share of the decrease in error, in both exact trees.
WITH RECURSIVE
-- include ../fragments/profile_trees.sql
, gains AS (
    SELECT task, feature, sum(if(feature_no = split.feature, split.gain, 0)) AS gain
    FROM nodes, features
    GROUP BY ALL
)
SELECT task, feature, if(gain > 0, gain / sum(gain) OVER (PARTITION BY task), 0) AS importance,
    (row_number() OVER (PARTITION BY task ORDER BY gain DESC, feature))::INT AS importance_rank
FROM gains
