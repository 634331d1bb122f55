WITH links(table_name, column_name, is_null, is_known) AS (
    SELECT 'admissions', 'subject_id', subject_id IS NULL, subject_id IN (SELECT subject_id FROM patients)
    FROM admissions
    UNION ALL
    SELECT 'icustays', 'subject_id', subject_id IS NULL, subject_id IN (SELECT subject_id FROM patients)
    FROM icustays
    UNION ALL
    SELECT 'diagnoses_icd', 'subject_id', subject_id IS NULL, subject_id IN (SELECT subject_id FROM patients)
    FROM diagnoses_icd
    UNION ALL
    SELECT 'noteevents', 'subject_id', subject_id IS NULL, subject_id IN (SELECT subject_id FROM patients)
    FROM noteevents
    UNION ALL
    SELECT 'chartevents', 'subject_id', subject_id IS NULL, subject_id IN (SELECT subject_id FROM patients)
    FROM chartevents
    UNION ALL
    SELECT 'icustays', 'hadm_id', hadm_id IS NULL, hadm_id IN (SELECT hadm_id FROM admissions)
    FROM icustays
    UNION ALL
    SELECT 'diagnoses_icd', 'hadm_id', hadm_id IS NULL, hadm_id IN (SELECT hadm_id FROM admissions)
    FROM diagnoses_icd
    UNION ALL
    SELECT 'noteevents', 'hadm_id', hadm_id IS NULL, hadm_id IN (SELECT hadm_id FROM admissions)
    FROM noteevents
    UNION ALL
    SELECT 'chartevents', 'hadm_id', hadm_id IS NULL, hadm_id IN (SELECT hadm_id FROM admissions)
    FROM chartevents
    UNION ALL
    SELECT 'chartevents', 'icustay_id', icustay_id IS NULL, icustay_id IN (SELECT icustay_id FROM icustays)
    FROM chartevents
    UNION ALL
    SELECT 'diagnoses_icd', 'icd9_code', icd9_code IS NULL, icd9_code IN (SELECT icd9_code FROM d_icd_diagnoses)
    FROM diagnoses_icd
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (NOT is_null AND NOT is_known) AS n_orphan
FROM links
GROUP BY ALL
