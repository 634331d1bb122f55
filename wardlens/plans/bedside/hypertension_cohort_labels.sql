WITH series AS (
    SELECT hadm_id FROM chartevents WHERE itemid IN (220045, 220210, 220277, 220181)
    GROUP BY hadm_id, itemid HAVING count(*) >= 2
)
SELECT hadm_id, subject_id,
       (SELECT count(DISTINCT icd9_code) FROM diagnoses_icd WHERE hadm_id = a.hadm_id) AS n_codes,
       (SELECT max(regexp_matches(icd9_code, '^40[1-5]')::INT) FROM diagnoses_icd
        WHERE hadm_id = a.hadm_id) AS hypertension,
       (SELECT count(*)::INT FROM series WHERE hadm_id = a.hadm_id) AS n_vitals
FROM admissions a
