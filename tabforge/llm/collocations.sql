-- Each language's most cohesive frequent phrases, from a count of every run of up to five words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), runs AS (
    SELECT lang,
           unnest(flatten([
               [array_to_string(words[i:i + k - 1], ' ') FOR i IN range(1, len(words) - k + 2)]
               FOR k IN range(1, 6)])) AS phrase
    FROM split
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM runs GROUP BY lang, phrase HAVING count(*) >= 100
), inner_runs AS (
    SELECT lang, f,
           unnest(flatten([
               [array_to_string(words[i:i + k - 1], ' ') FOR i IN range(1, len(words) - k + 2)]
               FOR k IN range(2, len(words))])) AS phrase
    FROM frequent
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN inner_runs USING (lang, phrase, f)
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN totals ON totals.lang = c.lang
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
