-- The name and type of each column of each delivered file.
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
headers AS (
    SELECT delivery_id, file_no, len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM parsed
    WHERE line_no = 1
),
cells AS (
    SELECT headers.*, line_no, fields[column_no] AS cell
    FROM headers
    LEFT JOIN (SELECT *, len(fields) AS width FROM parsed WHERE line_no > 1)
        USING (delivery_id, file_no, width)
)
SELECT delivery_id, file_no, column_no, column_name,
    count(line_no) AS n_records, count(cell) AS n_present,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY ALL
