-- Parsed dates, duration and calendar parts of each listing.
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
SELECT serial_no, start_date, end_date, (end_date - start_date)::INT AS duration_days,
    year(start_date)::INT AS start_year, month(start_date)::INT AS start_month,
    day(start_date)::INT AS start_day, (isodow(start_date) - 1)::INT AS start_weekday
FROM dated
