-- The exact regression tree's estimate for every training and test profile.
WITH RECURSIVE
-- include ../fragments/profile_trees.sql
SELECT id AS profile_id, if(is_test, 'test', 'train') AS split, y AS duration_days,
    output AS predicted_days
FROM scored
WHERE task = 'regression'
