WITH notes AS (
    SELECT note_id, train, mort_icu,
           [t FOR t IN regexp_extract_all(coalesce(chartext, ''), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
),
terms AS (
    SELECT * EXCLUDE (tokens), unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\p{L}\p{N}_]{2,}')) AS term
    FROM notes
),
counts AS (
    SELECT term, count(DISTINCT note_id) FILTER (mort_icu = 1) AS a, count(DISTINCT note_id) FILTER (mort_icu = 0) AS b,
           (SELECT count(*) FROM notes WHERE train = 1 AND mort_icu = 1) AS deaths,
           (SELECT count(*) FROM notes WHERE train = 1 AND mort_icu = 0) AS survivors
    FROM terms
    WHERE train = 1 AND mort_icu IN (0, 1)
    GROUP BY term
)
SELECT term, a AS n_died, b AS n_survived,
       (a + 0.5e0) * (survivors - b + 0.5e0) / ((b + 0.5e0) * (deaths - a + 0.5e0)) AS odds_ratio
FROM counts
