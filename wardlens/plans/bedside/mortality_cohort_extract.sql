WITH stays AS (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY intime NULLS LAST, icustay_id) AS stay_number
    FROM icustays
), visits AS (
    SELECT hadm_id, coalesce(ethnicity, '') AS ethnicity, coalesce(admission_type, '') AS kind,
           row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS LAST, hadm_id) AS visit_number
    FROM admissions
)
SELECT icustay_id, subject_id, hadm_id,
       CASE WHEN dod IS NULL THEN 0
            WHEN outtime IS NULL THEN NULL
            WHEN dod::DATE BETWEEN intime::DATE AND outtime::DATE THEN 1
            ELSE 0 END AS mort_icu,
       (year(intime) - year(dob))::DOUBLE AS age,
       (visit_number = 1)::INT AS first_hosp_stay,
       (stay_number = 1)::INT AS first_icu_stay,
       1 AS adult_icu,
       (ethnicity LIKE 'ASIAN%')::INT AS eth_asian,
       (ethnicity LIKE 'BLACK%')::INT AS eth_black,
       (ethnicity LIKE 'HISPANIC%')::INT AS eth_hispanic,
       (NOT regexp_matches(ethnicity, '^(ASIAN|BLACK|HISPANIC|WHITE)'))::INT AS eth_other,
       (ethnicity LIKE 'WHITE%')::INT AS eth_white,
       (kind = 'ELECTIVE')::INT AS admtype_elective,
       (kind = 'EMERGENCY')::INT AS admtype_emergency,
       (kind = 'NEWBORN')::INT AS admtype_newborn,
       (kind = 'URGENT')::INT AS admtype_urgent
FROM stays JOIN patients USING (subject_id) JOIN visits USING (hadm_id)
WHERE age >= 16
