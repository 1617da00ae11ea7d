-- Every node of both exact trees.
WITH RECURSIVE
-- include ../fragments/profile_trees.sql
SELECT task, path AS node_path, feature AS split_feature, split.cut AS threshold, n_rows,
    n_rows / max(n_rows) OVER (PARTITION BY task) AS row_share, mean_target
FROM nodes
LEFT JOIN features ON feature_no = split.feature
