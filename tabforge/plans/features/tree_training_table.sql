-- Tree features and both targets of the listings with two valid dates.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_text, '\d\d?-\d\d?-\d{4}')
            AND start_text NOT LIKE '%0000'
            THEN try_strptime(start_text, '%d-%m-%Y')::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_text, '\d\d?-\d\d?-\d{4}')
            AND end_text NOT LIKE '%0000'
            THEN try_strptime(end_text, '%d-%m-%Y')::DATE END AS end_date
    FROM giveaways
)
SELECT serial_no,
    year(start_date)::INT AS start_year, month(start_date)::INT AS start_month,
    day(start_date)::INT AS start_day, (isodow(start_date) - 1)::INT AS start_weekday,
    dense_rank() OVER (ORDER BY coalesce(genre, 'Unknown')) - 1 AS genre_code,
    coalesce(length(game), 0)::INT AS name_length, (end_date - start_date)::INT AS duration_days,
    coalesce(regexp_matches(lower(genre), 'aaa|open-world'), false)::INT AS is_aaa
FROM dated
QUALIFY duration_days IS NOT NULL
