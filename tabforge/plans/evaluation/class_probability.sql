-- The probability of class 1, of the true class, and the highest.
WITH cleaned AS (
    SELECT *, [if(isfinite(p), p, NULL) FOR p IN probabilities] AS entries FROM category_scores
)
SELECT DISTINCT run_id, game_id, entries[2] AS p_class_1,
    if(actual_code >= 0, entries[actual_code::BIGINT + 1], NULL) AS p_actual,
    list_max(entries) AS p_max
FROM cleaned
