WITH vitals(itemid, vital) AS (
    VALUES (220045, 'heartrate'), (220210, 'rbpm'), (220277, 'spo2'), (220181, 'bpmm')
),
present AS (
    SELECT hadm_id, vital AS feature_set
    FROM hypertension_charts JOIN vitals USING (itemid)
    GROUP BY ALL
    HAVING count(*) >= 2 AND bool_or(isfinite(valuenum))
),
complete AS (
    SELECT * FROM present
    UNION ALL
    SELECT hadm_id, 'all' FROM present GROUP BY hadm_id HAVING count(*) = 4
)
SELECT hadm_id, feature_set,
       CASE WHEN train IS NULL OR train NOT IN (0, 1) THEN 'no_split'
            WHEN hypertension IS NULL OR hypertension NOT IN (0, 1) THEN 'no_label'
            WHEN complete.hadm_id IS NULL THEN 'incomplete'
            WHEN train = 1 THEN 'train'
            ELSE 'test' END AS status
FROM (SELECT *, unnest(['heartrate', 'rbpm', 'spo2', 'bpmm', 'all']) AS feature_set FROM hypertension_patients)
LEFT JOIN complete USING (hadm_id, feature_set)
