SELECT min(valuenum) AS min_hr, max(valuenum) AS max_hr
FROM chartevents
WHERE itemid = 220045 AND isfinite(valuenum)
