-- The records of each delivery's first usable file, with their status.
WITH lines AS (
    SELECT delivery_id, file_no, line_no,
        regexp_replace(
            regexp_replace(raw_line, '\r$', ''), if(line_no = 1, '^\x{FEFF}', '^'), ''
        ) AS line
    FROM catalogue_lines
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))+') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] END AS fields
    FROM lines
    WHERE line <> ''
),
chosen AS (
    SELECT delivery_id, min(file_no) AS file_no
    FROM lines
    WHERE line_no = 1 AND line = 'serial no.,Game,Start,End,Genre'
    GROUP BY delivery_id
)
SELECT delivery_id, file_no, line_no,
    CASE WHEN len(fields) IS DISTINCT FROM 5 THEN 'malformed'
        WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'ok' ELSE 'bad_serial' END AS status,
    if(status = 'ok', fields[1], NULL)::BIGINT AS serial_no,
    if(status = 'ok', fields[2], NULL) AS game,
    if(status = 'ok', fields[3], NULL) AS start_text,
    if(status = 'ok', fields[4], NULL) AS end_text,
    if(status = 'ok', fields[5], NULL) AS genre
FROM parsed
JOIN chosen USING (delivery_id, file_no)
WHERE line_no > 1
