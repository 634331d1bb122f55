SELECT subject_id, admissions.* EXCLUDE (subject_id), gender, (year(dod) - year(dob))::INT AS age
FROM admissions JOIN patients USING (subject_id)
