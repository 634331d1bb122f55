WITH stays AS (
    SELECT * FROM adult_icu WHERE train = 0 AND mort_icu IN (0, 1)
),
scored AS (
    SELECT 'shock_index' AS score, heartrate_mean / sysbp_mean AS v, mort_icu FROM stays
    WHERE isfinite(sysbp_mean) AND isfinite(v)
    UNION ALL
    SELECT 'lactate', lactate, mort_icu FROM stays WHERE isfinite(lactate)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score ORDER BY v) + (count(*) OVER (PARTITION BY score, v) - 1) / 2 AS place
    FROM scored
)
SELECT score,
       count(place) FILTER (mort_icu = 1) AS n_positive, count(place) FILTER (mort_icu = 0) AS n_negative,
       (avg(place) FILTER (mort_icu = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (SELECT unnest(['shock_index', 'lactate']) AS score) LEFT JOIN ranked USING (score)
GROUP BY score
