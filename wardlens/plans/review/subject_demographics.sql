SELECT subject_id, hadm_id, ethnicity, gender, language, insurance, religion, marital_status,
       (year(dod) - year(dob))::INT AS age
FROM admissions JOIN patients USING (subject_id)
