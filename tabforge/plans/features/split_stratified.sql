-- A reproducible 70/30 split within each price category.
WITH priced AS (
    SELECT * FROM game_ratings WHERE price_category IS NOT NULL
),
shares AS (
    SELECT price_category, count(*) AS size, sum(size) OVER () AS total, (3 * total + 9) // 10 AS places
    FROM priced
    GROUP BY price_category
),
quotas AS (
    SELECT price_category, size,
        places * size // total + (
            row_number() OVER (ORDER BY places * size % total DESC, price_category)
                <= places - sum(places * size // total) OVER ()
        )::INT AS quota
    FROM shares
)
SELECT game_id, price_category,
    if(row_number() OVER (PARTITION BY price_category ORDER BY md5('42:' || game_id)) <= quota,
        'test', 'train') AS split
FROM priced
JOIN quotas USING (price_category)
