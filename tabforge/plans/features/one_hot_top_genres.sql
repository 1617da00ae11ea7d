-- The ten commonest genres and Other, as a list of indicators.
WITH commonest AS (
    SELECT genre, count(*) AS n FROM giveaways WHERE genre IS NOT NULL
    GROUP BY genre ORDER BY n DESC, genre LIMIT 10
),
pooled AS (
    SELECT serial_no, if(genre IN (SELECT genre FROM commonest), genre, 'Other') AS genre_group
    FROM giveaways
),
levelled AS (
    SELECT *, (SELECT list(DISTINCT genre_group ORDER BY genre_group) FROM pooled) AS levels
    FROM pooled
)
SELECT serial_no, genre_group, [(level = genre_group)::INT FOR level IN levels] AS indicators
FROM levelled
