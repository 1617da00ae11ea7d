-- The rating predictions as texts with four decimals.
SELECT run_id, game_id,
    if(isfinite(actual_rating), printf('%.4f', actual_rating), NULL) AS actual_rating,
    if(isfinite(predicted_linear), printf('%.4f', predicted_linear), NULL) AS predicted_linear,
    if(isfinite(predicted_ridge), printf('%.4f', predicted_ridge), NULL) AS predicted_ridge,
    if(isfinite(predicted_lasso), printf('%.4f', predicted_lasso), NULL) AS predicted_lasso
FROM rating_scores
