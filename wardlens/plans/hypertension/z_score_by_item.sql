WITH readings AS (
    SELECT hadm_id, itemid, charttime, train, CASE WHEN isfinite(valuenum) THEN valuenum END AS valuenum
    FROM hypertension_charts JOIN hypertension_patients USING (hadm_id)
    WHERE itemid IN (220045, 220210, 220277, 220181) AND train IN (0, 1)
),
stats AS (
    SELECT itemid, avg(valuenum) AS mean, stddev_samp(valuenum) AS deviation
    FROM readings WHERE train = 1 GROUP BY itemid HAVING count(DISTINCT valuenum) >= 2
)
SELECT readings.*, (valuenum - mean) / deviation AS z
FROM readings LEFT JOIN stats USING (itemid)
