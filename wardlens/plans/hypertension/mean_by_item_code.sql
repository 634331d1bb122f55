WITH series AS (
    SELECT hadm_id, itemid, count(*) AS n_rows, count(v) AS n_values,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (SELECT *, CASE WHEN isfinite(valuenum) THEN valuenum END AS v FROM hypertension_charts)
    WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL
    GROUP BY hadm_id, itemid
    HAVING count(*) >= 2
)
SELECT hadm_id,
       max(mean_value) FILTER (itemid = 220045) AS "220045",
       max(mean_value) FILTER (itemid = 220210) AS "220210",
       max(mean_value) FILTER (itemid = 220277) AS "220277",
       max(mean_value) FILTER (itemid = 220181) AS "220181"
FROM series
GROUP BY hadm_id
