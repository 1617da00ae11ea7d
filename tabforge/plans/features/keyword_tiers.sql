-- The first keyword tier that each genre text matches.
SELECT serial_no,
    CASE WHEN regexp_matches(lower(genre), 'action|rpg|shooter|fps|adventure') THEN 1
        WHEN regexp_matches(lower(genre), 'puzzle|sim|strategy|horror') THEN 2 ELSE 0 END AS tier,
    (tier = 1)::INT AS is_popular
FROM giveaways
