-- The predictions for games whose record has no gaps.
WITH complete AS (
    SELECT game_id
    FROM game_ratings
    WHERE price_category IS NOT NULL AND isfinite(COLUMNS(* EXCLUDE price_category)::DOUBLE)
)
SELECT run_id, game_id,
    if(isfinite(actual_rating), actual_rating, NULL) AS actual_rating,
    if(isfinite(predicted_linear), predicted_linear, NULL) AS predicted_linear
FROM rating_scores
SEMI JOIN complete USING (game_id)
