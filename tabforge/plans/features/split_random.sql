-- A reproducible 70/30 split.
SELECT game_id,
    if(row_number() OVER (ORDER BY md5('42:' || game_id)) <= (3 * count(*) OVER () + 9) // 10,
        'test', 'train') AS split
FROM game_ratings
