WITH notes AS (
    SELECT note_id,
           [t FOR t IN regexp_extract_all(coalesce(chartext, ''), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
)
SELECT note_id, coalesce(array_to_string(tokens, ' '), '') AS clean_text, len(tokens)::INT AS n_tokens
FROM notes
