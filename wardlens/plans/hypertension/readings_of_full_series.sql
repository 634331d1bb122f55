SELECT *
FROM hypertension_charts
WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY hadm_id, itemid) >= 2
