WITH vitals(itemid, vital) AS (
    VALUES (220045, 'heartrate'), (220210, 'rbpm'), (220277, 'spo2'), (220181, 'bpmm')
),
peaks AS (
    SELECT vital, hypertension, max(valuenum) AS cutoff
    FROM hypertension_charts JOIN vitals USING (itemid) JOIN hypertension_patients USING (hadm_id)
    WHERE train = 1 AND hypertension IN (0, 1) AND isfinite(valuenum)
    GROUP BY vital, hadm_id, hypertension
),
counts AS (
    SELECT DISTINCT vital, cutoff,
           count(*) FILTER (hypertension = 1) OVER above AS tp, count(*) FILTER (hypertension = 0) OVER above AS fp,
           count(*) FILTER (hypertension = 1) OVER (PARTITION BY vital ORDER BY cutoff) AS fn
    FROM peaks
    WINDOW above AS (PARTITION BY vital ORDER BY cutoff RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT *, row_number() OVER (PARTITION BY vital ORDER BY f1 DESC, cutoff) = 1 AS is_best
FROM (SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM counts)
