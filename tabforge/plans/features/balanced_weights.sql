-- Weights that make every price category count the same.
SELECT game_id, price_category,
    count(*) OVER () / (
        count(DISTINCT price_category) OVER () * count(*) OVER (PARTITION BY price_category)
    ) AS weight
FROM game_ratings
WHERE price_category IS NOT NULL
