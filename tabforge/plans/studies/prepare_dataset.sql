-- The filled, scaled, pooled and twice split catalogue.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_text, '\d\d?-\d\d?-\d{4}')
            AND start_text NOT LIKE '%0000'
            THEN try_strptime(start_text, '%d-%m-%Y')::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_text, '\d\d?-\d\d?-\d{4}')
            AND end_text NOT LIKE '%0000'
            THEN try_strptime(end_text, '%d-%m-%Y')::DATE END AS end_date
    FROM giveaways
),
derived AS (
    SELECT serial_no, game, genre, serial_no AS serial_scaled,
        end_date - start_date AS duration, year(start_date) AS start_year,
        month(start_date) AS start_month, isodow(start_date) - 1 AS start_weekday,
        length(game) AS name_length,
        coalesce(contains(lower(genre), 'rpg'), false)::INT AS genre_rpg,
        coalesce(contains(lower(genre), 'horror'), false)::INT AS genre_horror,
        coalesce(contains(lower(genre), 'action'), false)::INT AS genre_action,
        coalesce(contains(lower(genre), 'strategy'), false)::INT AS genre_strategy,
        coalesce(contains(lower(genre), 'puzzle'), false)::INT AS genre_puzzle,
        coalesce(contains(lower(genre), 'adventure'), false)::INT AS genre_adventure,
        coalesce(contains(lower(genre), 'simulator'), false)::INT AS genre_simulator,
        coalesce(regexp_matches(lower(genre), 'action|rpg|adventure')
            AND end_date - start_date > 7, false)::INT AS is_popular_genre
    FROM dated
),
filled AS (
    SELECT * REPLACE (
        coalesce(duration, (SELECT median(duration) FROM derived)) AS duration,
        coalesce(start_year, (SELECT median(start_year) FROM derived)) AS start_year,
        coalesce(start_month, (SELECT median(start_month) FROM derived)) AS start_month,
        coalesce(start_weekday, (SELECT median(start_weekday) FROM derived)) AS start_weekday,
        coalesce(name_length, (SELECT median(name_length) FROM derived)) AS name_length,
        coalesce(game, (
            SELECT game FROM derived WHERE game IS NOT NULL
            GROUP BY game ORDER BY count(*) DESC, game LIMIT 1
        ), 'Unknown') AS game,
        coalesce(genre, (
            SELECT genre FROM derived WHERE genre IS NOT NULL
            GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1
        ), 'Unknown') AS genre
    )
    FROM derived
),
commonest AS (
    SELECT genre, count(*) AS n FROM filled WHERE genre IS NOT NULL
    GROUP BY genre ORDER BY n DESC, genre LIMIT 10
),
scaled AS (
    SELECT serial_no, game,
        (COLUMNS(* EXCLUDE (serial_no, game, genre, is_popular_genre))::DOUBLE
            - min(COLUMNS(* EXCLUDE (serial_no, game, genre, is_popular_genre))) OVER ())
        / coalesce(nullif(
            max(COLUMNS(* EXCLUDE (serial_no, game, genre, is_popular_genre))::DOUBLE) OVER ()
            - min(COLUMNS(* EXCLUDE (serial_no, game, genre, is_popular_genre))) OVER (), 0), 1)
        AS "\0",
        is_popular_genre,
        if(genre IN (SELECT genre FROM commonest), genre, 'Other') AS genre_group
    FROM filled
),
shares AS (
    SELECT is_popular_genre, count(*) AS size, sum(size) OVER () AS total, (3 * total + 9) // 10 AS places
    FROM derived
    GROUP BY is_popular_genre
),
quotas AS (
    SELECT is_popular_genre, size,
        places * size // total + (
            row_number() OVER (ORDER BY places * size % total DESC, is_popular_genre)
                <= places - sum(places * size // total) OVER ()
        )::INT AS quota
    FROM shares
)
SELECT scaled.*,
    if(row_number() OVER (PARTITION BY is_popular_genre ORDER BY md5('42:' || serial_no)) <= quota,
        'test', 'train') AS clf_split,
    if(row_number() OVER (ORDER BY md5('42:' || serial_no)) <= (3 * count(*) OVER () + 9) // 10,
        'test', 'train') AS reg_split
FROM scaled
JOIN quotas USING (is_popular_genre)
