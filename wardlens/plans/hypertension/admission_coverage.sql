SELECT *
FROM hypertension_patients
FULL JOIN (SELECT hadm_id, count(*) AS n_rows FROM hypertension_charts WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
    USING (hadm_id)
