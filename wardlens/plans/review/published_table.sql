SELECT *
FROM admissions
