-- The first of ten growing samples that holds each training game.
WITH placed AS (
    SELECT game_id, (3 * count(*) OVER () + 9) // 10 AS n_test, count(*) OVER () - n_test AS n_train,
        row_number() OVER (ORDER BY md5('42:' || game_id)) - n_test AS place
    FROM game_ratings
)
SELECT game_id, ((10 * place + n_train - 1) // n_train)::INT AS first_sample
FROM placed
WHERE place > 0
