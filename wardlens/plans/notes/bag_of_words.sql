WITH notes AS (
    SELECT note_id,
           [t FOR t IN regexp_extract_all(lower(coalesce(chartext, '')), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
)
SELECT note_id, dense_rank() OVER (ORDER BY term) - 1 AS term_id, count(*) AS term_count
FROM (SELECT note_id, unnest(tokens) AS term FROM notes)
GROUP BY note_id, term
