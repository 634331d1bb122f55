-- The AUC from the mean rank of the deaths, with tied values sharing their average rank.
WITH cells AS (
    SELECT icustay_id, train, mort_icu, feature, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM adult_icu UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (icustay_id, train, mort_icu))))
),
ranked AS (
    SELECT feature, if(train = 1, 'train', 'test') AS split, mort_icu,
           rank() OVER (PARTITION BY feature, train ORDER BY v)
           + (count(*) OVER (PARTITION BY feature, train, v) - 1) / 2 AS place
    FROM cells
    WHERE train IN (0, 1) AND mort_icu IN (0, 1) AND v IS NOT NULL
)
SELECT feature, split,
       count(place) FILTER (mort_icu = 1) AS n_positive, count(place) FILTER (mort_icu = 0) AS n_negative,
       (avg(place) FILTER (mort_icu = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (SELECT feature, unnest(['train', 'test']) AS split FROM (SELECT DISTINCT feature FROM cells))
LEFT JOIN ranked USING (feature, split)
GROUP BY feature, split
