WITH vitals(itemid, vital) AS (
    VALUES (220045, 'heartrate'), (220210, 'rbpm'), (220277, 'spo2'), (220181, 'bpmm')
),
series AS (
    SELECT hadm_id, itemid, count(*) AS n_rows, count(v) AS n_values,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (SELECT *, CASE WHEN isfinite(valuenum) THEN valuenum END AS v FROM hypertension_charts)
    WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL
    GROUP BY hadm_id, itemid
    HAVING count(*) >= 2
),
cells AS (
    SELECT hadm_id, unnest((SELECT list(DISTINCT itemid) FROM series)) AS itemid
    FROM (SELECT DISTINCT hadm_id FROM series)
)
SELECT hadm_id, coalesce(vital, itemid::VARCHAR) || unnest(['_min', '_max', '_mean']) AS column_name,
       unnest([min_value, max_value, mean_value]) AS value
FROM cells LEFT JOIN series USING (hadm_id, itemid) LEFT JOIN vitals USING (itemid)
