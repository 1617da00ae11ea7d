-- Big-budget and long-popular-offer labels.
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
    coalesce(regexp_matches(lower(genre), 'aaa|open-world'), false)::INT AS is_aaa,
    coalesce(regexp_matches(lower(genre), 'action|rpg|adventure')
            AND end_date - start_date > 7, false)::INT AS is_popular_genre
FROM dated
