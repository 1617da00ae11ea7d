-- Distinct values per column, other than null and NaN.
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
)
SELECT table_name, column_name,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS n_distinct
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('giveaways', 'game_ratings')
GROUP BY ALL
