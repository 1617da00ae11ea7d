-- Type, place and missing values of every column of the source tables.
WITH cells AS (
    SELECT 'giveaways' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM giveaways)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'game_ratings' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (
        if(isnan(popularity_score), NULL, popularity_score) AS popularity_score,
        if(isnan(user_rating), NULL, user_rating) AS user_rating
    ) FROM game_ratings))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'game_profiles' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM game_profiles)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
sizes AS (
    SELECT 'giveaways' AS table_name, count(*) AS n_rows FROM giveaways
    UNION ALL
    SELECT 'game_ratings' AS table_name, count(*) AS n_rows FROM game_ratings
    UNION ALL
    SELECT 'game_profiles' AS table_name, count(*) AS n_rows FROM game_profiles
),
profile AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type,
        n_rows, count(cell) AS n_present, n_rows - count(cell) AS n_missing
    FROM information_schema.columns
    JOIN sizes USING (table_name)
    LEFT JOIN cells USING (table_name, column_name)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM profile
