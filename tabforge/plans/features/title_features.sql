-- Each title's length and whether it holds a digit.
SELECT serial_no, length(game)::INT AS name_length,
    coalesce(regexp_matches(game, '\p{Nd}'), false)::INT AS has_digit
FROM giveaways
