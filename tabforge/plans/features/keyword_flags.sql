-- One flag per genre keyword.
SELECT serial_no,
    coalesce(contains(lower(genre), 'rpg'), false)::INT AS genre_rpg,
    coalesce(contains(lower(genre), 'horror'), false)::INT AS genre_horror,
    coalesce(contains(lower(genre), 'action'), false)::INT AS genre_action,
    coalesce(contains(lower(genre), 'strategy'), false)::INT AS genre_strategy,
    coalesce(contains(lower(genre), 'puzzle'), false)::INT AS genre_puzzle,
    coalesce(contains(lower(genre), 'adventure'), false)::INT AS genre_adventure,
    coalesce(contains(lower(genre), 'simulator'), false)::INT AS genre_simulator
FROM giveaways
