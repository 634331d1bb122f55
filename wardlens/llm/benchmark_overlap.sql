WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (
        SELECT id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 8, 2))) AS place
        FROM texts
        WHERE is_item AND len(words) > 0
    )
), passages AS (
    SELECT id, size, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place
    FROM (
        SELECT id, size, [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)] AS phrases
        FROM texts, (SELECT DISTINCT size FROM windows)
        WHERE NOT is_item
    )
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
