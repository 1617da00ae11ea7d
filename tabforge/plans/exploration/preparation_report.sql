-- Gaps, median and range of each derived catalogue feature.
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
    SELECT end_date - start_date AS duration_days, year(start_date) AS start_year,
        month(start_date) AS start_month, isodow(start_date) - 1 AS start_weekday,
        length(game) AS name_length, true AS is_listing
    FROM dated
    -- A row of nulls lets an empty table list its features.
    UNION ALL BY NAME SELECT NULL AS is_listing
)
SELECT feature, count(is_listing) - count(x) AS missing_before,
    if(count(x) = 0, count(is_listing), 0) AS missing_after,
    median(x) AS fill_value, min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value
FROM derived UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE is_listing)))
GROUP BY feature
