-- Rating and price predictions side by side.
SELECT DISTINCT run_id, game_id,
    if(isfinite(actual_rating), actual_rating, NULL) AS actual_rating,
    if(isfinite(predicted_linear), predicted_linear, NULL) AS predicted_linear,
    if(isfinite(predicted_ridge), predicted_ridge, NULL) AS predicted_ridge,
    if(isfinite(predicted_lasso), predicted_lasso, NULL) AS predicted_lasso,
    actual_code, predicted_code,
    CASE WHEN category_scores.run_id IS NULL THEN 'rating'
        WHEN rating_scores.run_id IS NULL THEN 'category' ELSE 'both' END AS found_in
FROM rating_scores
FULL JOIN category_scores USING (run_id, game_id)
