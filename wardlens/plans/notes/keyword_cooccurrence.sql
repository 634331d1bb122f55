WITH notes AS (
    SELECT note_id,
           [t FOR t IN regexp_extract_all(lower(coalesce(chartext, '')), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT DISTINCT note_id, unnest(tokens) AS term FROM notes)
),
shared AS (
    SELECT k.term AS keyword, w.term AS word, count(*) AS n_both, n_both / (k.n + w.n - n_both) AS overlap
    FROM held k JOIN held w USING (note_id)
    WHERE k.term IN ('respiratory', 'vomiting', 'urine', 'pulse') AND w.term <> k.term
    GROUP BY k.term, w.term, k.n, w.n
)
SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY overlap DESC, word))::INT AS rank,
       word, n_both, overlap
FROM shared
QUALIFY rank <= 50
