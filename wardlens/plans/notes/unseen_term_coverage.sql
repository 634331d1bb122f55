WITH notes AS (
    SELECT note_id, train, mort_icu,
           [t FOR t IN regexp_extract_all(coalesce(chartext, ''), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM adult_notes)
),
terms AS (
    SELECT * EXCLUDE (tokens), unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\p{L}\p{N}_]{2,}')) AS term
    FROM notes
),
clinical AS (
    SELECT row_id, category,
           [t FOR t IN regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]+') IF NOT list_contains(stop, t)] AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM noteevents)
),
clinical_terms AS (
    SELECT row_id, unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\p{L}\p{N}_]{2,}')) AS term
    FROM clinical
),
checked AS (
    SELECT *, term IN (SELECT term FROM terms WHERE train = 1) AS is_known FROM clinical_terms
)
SELECT category, count(DISTINCT row_id) AS n_notes, count(term) AS n_terms,
       count(*) FILTER (NOT is_known) AS n_unseen, count(DISTINCT term) FILTER (NOT is_known) AS n_unseen_distinct,
       n_notes - count(DISTINCT row_id) FILTER (is_known) AS n_blind_notes
FROM clinical LEFT JOIN checked USING (row_id)
GROUP BY category
