-- Labelled training rows from the records of each delivery's first file that has any.
WITH lines AS (
    SELECT delivery_id, file_no, line_no, regexp_replace(raw_line, '\r$', '') AS line
    FROM catalogue_lines
),
parsed AS (
    SELECT delivery_id, file_no, line_no, [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] AS fields
    FROM lines
    SEMI JOIN (
        FROM lines
        WHERE line_no = 1
            AND regexp_replace(line, '^\x{FEFF}', '') = 'serial no.,Game,Start,End,Genre'
    ) USING (delivery_id, file_no)
    WHERE line_no > 1 AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*)){5}')
),
records AS (
    SELECT *, try_cast(fields[1] AS DOUBLE) AS serial_value, [
            CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') AND text NOT LIKE '%0000'
                THEN try_strptime(text, '%d-%m-%Y')::DATE END
            FOR text IN fields[3:4]
        ] AS dates
    FROM parsed
    WHERE regexp_full_match(fields[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(serial_value)
    QUALIFY file_no = min(file_no) OVER (PARTITION BY delivery_id)
)
SELECT delivery_id, file_no, line_no, serial_value,
    coalesce(dates[2] - dates[1], median(dates[2] - dates[1]) OVER (PARTITION BY delivery_id), 0)
        ::DOUBLE AS duration_days,
    coalesce(year(dates[1]), 0)::INT AS start_year,
    coalesce(month(dates[1]), 0)::INT AS start_month,
    coalesce(isodow(dates[1]) - 1, 0)::INT AS start_weekday,
    length(fields[2])::INT AS name_length,
    regexp_matches(fields[2], '\p{Nd}')::INT AS has_digit,
    regexp_matches(lower(fields[5]), 'action|rpg|shooter|fps|adventure')::INT AS is_popular
FROM records
