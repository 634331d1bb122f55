WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
), words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs
    WHERE length(run) >= 5
    GROUP BY word
    HAVING n >= 3
), deletions AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = near.other
    GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), chains AS (
    SELECT word, word AS root, form AS further FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.further
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE further IS NULL
