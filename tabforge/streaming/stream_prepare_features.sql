-- Each change, filled, scaled and pooled by the catalogue's statistics.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_text, '\d\d?-\d\d?-\d{4}')
            AND start_text NOT LIKE '%0000'
            THEN try_strptime(start_text, '%d-%m-%Y')::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_text, '\d\d?-\d\d?-\d{4}')
            AND end_text NOT LIKE '%0000'
            THEN try_strptime(end_text, '%d-%m-%Y')::DATE END AS end_date
    FROM (SELECT * FROM giveaways UNION ALL BY NAME SELECT DISTINCT * FROM giveaway_feed)
),
commonest AS (
    SELECT genre, count(*) AS n FROM giveaways WHERE genre IS NOT NULL
    GROUP BY genre ORDER BY n DESC, genre LIMIT 10
),
derived AS (
    SELECT change_id, serial_no,
        end_date - start_date AS duration, year(start_date) AS start_year,
        month(start_date) AS start_month, isodow(start_date) - 1 AS start_weekday,
        length(game) AS name_length,
        coalesce(genre, (SELECT genre FROM commonest ORDER BY n DESC, genre LIMIT 1)) AS genre
    FROM dated
)
SELECT change_id, serial_no,
    (coalesce(COLUMNS(* EXCLUDE (change_id, serial_no, genre)),
        median(COLUMNS(* EXCLUDE (change_id, serial_no, genre))) FILTER (change_id IS NULL) OVER ())
        - min(COLUMNS(* EXCLUDE (change_id, serial_no, genre))) FILTER (change_id IS NULL) OVER ())
    / coalesce(nullif(
        max(COLUMNS(* EXCLUDE (change_id, serial_no, genre))) FILTER (change_id IS NULL) OVER ()
        - min(COLUMNS(* EXCLUDE (change_id, serial_no, genre))) FILTER (change_id IS NULL) OVER (),
        0), 1) AS "\0",
    if(genre IN (SELECT genre FROM commonest), genre, 'Other') AS genre_group
FROM derived
QUALIFY change_id IS NOT NULL
