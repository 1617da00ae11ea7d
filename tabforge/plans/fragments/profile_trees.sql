-- The duration tree and the big-budget tree of the profiles, and the names of their `features`.
features(feature_no, feature) AS (
    VALUES (1, 'start_year'), (2, 'start_month'), (3, 'name_length'), (4, 'category_code')
),
complete AS (
    SELECT *, [start_year, start_month, name_length, category_code]::DOUBLE[] AS x
    FROM game_profiles
    WHERE list_count(x) = 4
),
labelled(task, id, x, y) AS (
    SELECT 'regression', profile_id, x, duration_days FROM complete WHERE duration_days IS NOT NULL
    UNION ALL
    SELECT 'classification', profile_id, x, is_aaa FROM complete WHERE is_aaa IN (0, 1)
),
-- include holdout.sql
, examples AS (FROM weighted),
-- include exact_trees.sql
