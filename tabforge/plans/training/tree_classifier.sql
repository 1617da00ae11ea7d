-- The exact class-balanced tree's verdict on every training and test profile.
WITH RECURSIVE
-- include ../fragments/profile_trees.sql
SELECT id AS profile_id, if(is_test, 'test', 'train') AS split, y AS is_aaa, output AS probability,
    (output > 0.5)::INT AS predicted_label
FROM scored
WHERE task = 'classification'
