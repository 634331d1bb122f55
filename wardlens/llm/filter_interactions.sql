WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marked AS (
    SELECT part,
           concat(
               if(len(words) < 100, 'A', ''),
               if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), judged AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS letter, fails, good, is_toxic,
           contains(fails, letter) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') = fails AS is_left
    FROM marked, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
       count(*) FILTER (is_left AND NOT fails_here) AS kept,
       count(*) FILTER (is_left AND fails_here) AS removed,
       count(*) FILTER (NOT is_left AND fails_here) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (is_left AND fails_here AND good) AS good_lost,
       count(*) FILTER (is_left AND fails_here AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM judged
GROUP BY part, filter_order, step, letter
