SELECT *
FROM hypertension_charts LEFT JOIN hypertension_patients USING (hadm_id)
