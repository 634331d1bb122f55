WITH notes AS (
    SELECT note_id, train, mort_icu,
           [t FOR t IN regexp_extract_all(coalesce(chartext, ''), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
),
terms AS (
    SELECT * EXCLUDE (tokens), unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\p{L}\p{N}_]{2,}')) AS term
    FROM notes
),
known AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(DISTINCT note_id) AS doc_freq,
           ln((1 + (SELECT count(*) FROM notes WHERE train = 1)) / (1 + doc_freq)) + 1 AS idf
    FROM terms
    WHERE train = 1
    GROUP BY term
),
vectors AS (
    SELECT note_id, term, train, raw / sqrt(sum(raw * raw) OVER (PARTITION BY note_id)) AS weight
    FROM (SELECT note_id, term, train, count(*) * idf AS raw
          FROM terms JOIN known USING (term) WHERE train IN (0, 1) GROUP BY note_id, term, train, idf)
)
SELECT note_id, (row_number() OVER (PARTITION BY note_id ORDER BY weight DESC, term))::INT AS rank, term, weight
FROM vectors
QUALIFY rank <= 5
