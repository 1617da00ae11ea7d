-- Every genre text ranked by frequency.
SELECT genre, count(*) AS n, row_number() OVER (ORDER BY n DESC, genre) AS frequency_rank
FROM giveaways
WHERE genre IS NOT NULL
GROUP BY genre
