SELECT icd9_code, short_title, count(DISTINCT hadm_id) AS n_admissions, count(icustay_id) AS n_stays,
       avg((epoch_us(outtime) - epoch_us(intime)) / 3.6e9) FILTER (outtime >= intime) AS mean_stay_hours,
       count(*) FILTER (mort_icu IN (0, 1)) AS n_labelled, count(*) FILTER (mort_icu = 1) AS n_deaths
FROM (SELECT DISTINCT icd9_code, hadm_id FROM diagnoses_icd WHERE seq_num = 1)
JOIN d_icd_diagnoses USING (icd9_code)
LEFT JOIN icustays USING (hadm_id)
LEFT JOIN adult_icu USING (icustay_id)
GROUP BY ALL
