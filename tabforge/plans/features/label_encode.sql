-- Each listing's genre as its place among all genre texts.
SELECT serial_no, dense_rank() OVER (ORDER BY coalesce(genre, 'Unknown')) - 1 AS genre_code
FROM giveaways
