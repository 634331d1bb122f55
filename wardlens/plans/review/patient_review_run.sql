WITH heart_rates AS (SELECT * FROM chartevents WHERE itemid = 220045 AND isfinite(valuenum))
SELECT subject_id,
       (SELECT count(*) FROM admissions WHERE subject_id = p.subject_id) AS n_admissions,
       (SELECT count(*) FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd9_code)
        WHERE subject_id = p.subject_id AND seq_num = 1) AS n_primary_diagnoses,
       (SELECT count(*) FROM icustays WHERE subject_id = p.subject_id)
       * (SELECT count(*) FROM noteevents
          WHERE subject_id = p.subject_id AND category = 'Discharge summary') AS n_stay_summaries,
       (SELECT min(valuenum) FROM heart_rates WHERE subject_id = p.subject_id) AS min_hr,
       (SELECT max(valuenum) FROM heart_rates WHERE subject_id = p.subject_id) AS max_hr
FROM patients p
