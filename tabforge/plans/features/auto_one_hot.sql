-- An indicator per row and level of each text column with at most five values.
WITH cells AS (
    SELECT 'game_ratings' AS table_name, game_id AS row_id, 'price_category' AS column_name,
        price_category AS cell
    FROM game_ratings
    UNION ALL
    SELECT 'giveaways', serial_no, column_name, cell
    FROM giveaways UNPIVOT INCLUDE NULLS (cell FOR column_name IN (game, start_text, end_text, genre))
),
levels AS (
    SELECT table_name, column_name, cell AS level_value
    FROM (SELECT DISTINCT table_name, column_name, cell FROM cells WHERE cell IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY table_name, column_name) <= 5
)
SELECT table_name, row_id, column_name, level_value,
    (cell IS NOT DISTINCT FROM level_value)::INT AS indicator_value
FROM cells
JOIN levels USING (table_name, column_name)
