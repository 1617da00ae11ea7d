-- The catalogue with the latest change to each listing applied.
WITH versions AS (
    SELECT * FROM giveaways
    UNION ALL BY NAME
    SELECT * FROM giveaway_feed WHERE serial_no IS NOT NULL AND changed_at IS NOT NULL
)
SELECT serial_no, game, start_text, end_text, genre, change_id
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY serial_no ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
