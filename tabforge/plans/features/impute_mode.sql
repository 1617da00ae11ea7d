-- Titles and genres filled with the commonest one.
SELECT serial_no,
    coalesce(game, (
        SELECT game FROM giveaways WHERE game IS NOT NULL
        GROUP BY game ORDER BY count(*) DESC, game LIMIT 1
    ), 'Unknown') AS game,
    coalesce(genre, (
        SELECT genre FROM giveaways WHERE genre IS NOT NULL
        GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1
    ), 'Unknown') AS genre
FROM giveaways
