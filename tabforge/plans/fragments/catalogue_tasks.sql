-- The catalogue's rows for the duration tree and for the big-budget tree, as `weighted`.
listings AS (
    SELECT *,
        [serial_no, start_year, start_month, start_day, start_weekday, genre_code, name_length]
            ::DOUBLE[] AS x
    FROM (
        -- include ../features/tree_training_table.sql
    )
),
labelled(task, id, x, y) AS (
    SELECT 'regression', serial_no, x, duration_days FROM listings
    UNION ALL
    SELECT 'classification', serial_no, x, is_aaa FROM listings
),
-- include holdout.sql
