WITH per_patient AS (
    SELECT attribute, value, subject_id, dod, year(dod) - year(dob) AS age, count(*) AS n
    FROM (SELECT * FROM admissions JOIN patients USING (subject_id))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (gender, ethnicity, language, insurance, religion, marital_status))
    GROUP BY ALL
)
SELECT attribute, value, sum(n)::BIGINT AS n_admissions, count(*) AS n_patients, count(dod) AS n_deceased,
       median(age) AS median_age
FROM per_patient
GROUP BY ALL
