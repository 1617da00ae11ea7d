-- The filled, standardised and split table of the popularity task.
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
    SELECT serial_no,
        coalesce(end_date - start_date, (SELECT median(end_date - start_date) FROM dated), 0)
            AS duration_days,
        coalesce(month(start_date), 0) AS start_month,
        coalesce(isodow(start_date) - 1, 0) AS start_weekday,
        coalesce(year(start_date), 0) AS start_year,
        coalesce(length(game), 0) AS name_length,
        coalesce(regexp_matches(game, '\p{Nd}'), false)::INT AS has_digit,
        serial_no AS serial_scaled,
        coalesce(regexp_matches(lower(genre), 'action|rpg|shooter|fps|adventure'), false)::INT
            AS is_popular
    FROM dated
),
scaled AS (
    SELECT serial_no,
        (COLUMNS(* EXCLUDE (serial_no, is_popular))
            - avg(COLUMNS(* EXCLUDE (serial_no, is_popular))) OVER ())
            / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (serial_no, is_popular))) OVER (), 0), 1)
            AS "\0",
        is_popular
    FROM derived
),
shares AS (
    SELECT is_popular, count(*) AS size, sum(size) OVER () AS total, (3 * total + 9) // 10 AS places
    FROM derived
    GROUP BY is_popular
),
quotas AS (
    SELECT is_popular, size,
        places * size // total + (
            row_number() OVER (ORDER BY places * size % total DESC, is_popular)
                <= places - sum(places * size // total) OVER ()
        )::INT AS quota
    FROM shares
)
SELECT scaled.*,
    if(row_number() OVER (PARTITION BY is_popular ORDER BY md5('42:' || serial_no)) <= quota,
        'test', 'train') AS split
FROM scaled
JOIN quotas USING (is_popular)
