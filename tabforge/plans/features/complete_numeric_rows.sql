-- The numeric columns of the games that lack none of them.
SELECT * EXCLUDE price_category
FROM game_ratings
WHERE isfinite(COLUMNS(* EXCLUDE price_category)::DOUBLE)
