WITH stays AS (
    SELECT * FROM adult_icu WHERE train = 0 AND mort_icu IN (0, 1)
),
scored AS (
    SELECT 'shock_index' AS score, heartrate_mean / sysbp_mean AS v, mort_icu FROM stays
    WHERE isfinite(sysbp_mean) AND isfinite(v)
    UNION ALL
    SELECT 'lactate', lactate, mort_icu FROM stays WHERE isfinite(lactate)
),
steps AS (
    SELECT score, v AS threshold, count(*) FILTER (mort_icu = 1) AS p, count(*) FILTER (mort_icu = 0) AS n
    FROM scored GROUP BY ALL
    UNION ALL
    SELECT unnest(['shock_index', 'lactate']), NULL, 0, 0
),
points AS (
    SELECT score, threshold, (sum(p) OVER falling)::BIGINT AS tp, (sum(n) OVER falling)::BIGINT AS fp,
           sum(p) OVER (PARTITION BY score) AS deaths, sum(n) OVER (PARTITION BY score) AS survivors,
           row_number() OVER falling <= 2 OR lead([p, n]) OVER falling IS DISTINCT FROM [p, n] AS is_kept
    FROM steps
    WINDOW falling AS (PARTITION BY score ORDER BY threshold DESC NULLS FIRST)
)
SELECT score, row_number() OVER (PARTITION BY score ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
       threshold, tp, fp, tp / nullif(deaths, 0) AS tpr, fp / nullif(survivors, 0) AS fpr
FROM points
WHERE is_kept
