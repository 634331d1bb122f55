SELECT subject_id, gender, (year(dod) - year(dob))::INT AS age
FROM patients
