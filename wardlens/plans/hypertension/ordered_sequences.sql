WITH vitals(itemid, vital) AS (
    VALUES (220045, 'heartrate'), (220210, 'rbpm'), (220277, 'spo2'), (220181, 'bpmm')
)
SELECT hadm_id, vital, train, hypertension, count(*) AS n_readings,
       list(valuenum ORDER BY charttime NULLS LAST, valuenum) AS readings
FROM hypertension_charts JOIN vitals USING (itemid) JOIN hypertension_patients USING (hadm_id)
WHERE train IN (0, 1) AND hypertension IN (0, 1) AND isfinite(valuenum)
GROUP BY ALL
HAVING count(*) >= 2
