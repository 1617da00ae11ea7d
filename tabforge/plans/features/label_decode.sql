-- Actual and predicted price codes as category names.
WITH dictionary AS (
    SELECT price_category, row_number() OVER (ORDER BY price_category) - 1 AS code
    FROM (SELECT DISTINCT price_category FROM game_ratings WHERE price_category IS NOT NULL)
)
SELECT DISTINCT run_id, game_id,
    actual.price_category AS actual_category, predicted.price_category AS predicted_category
FROM category_scores
LEFT JOIN dictionary AS actual ON actual.code = actual_code
LEFT JOIN dictionary AS predicted ON predicted.code = predicted_code
