SELECT hadm_id, itemid, count(*) AS n_rows, count(v) AS n_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(valuenum) THEN valuenum END AS v FROM chartevents)
WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL
GROUP BY hadm_id, itemid
HAVING count(*) >= 2
