-- The catalogue after a round trip through CSV, which turns empty text into null.
SELECT serial_no, nullif(game, '') AS game, nullif(start_text, '') AS start_text,
    nullif(end_text, '') AS end_text, nullif(genre, '') AS genre
FROM giveaways
