SELECT p.subject_id, min(valuenum) AS min_hr, max(valuenum) AS max_hr
FROM patients p
LEFT JOIN chartevents c ON c.subject_id = p.subject_id AND itemid = 220045 AND isfinite(valuenum)
GROUP BY p.subject_id
