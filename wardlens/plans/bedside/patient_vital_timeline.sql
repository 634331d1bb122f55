SELECT row_id, subject_id, itemid, charttime, valuenum, row_number() OVER so_far AS position,
       min(valuenum) OVER so_far AS min_so_far, max(valuenum) OVER so_far AS max_so_far
FROM chartevents
WHERE itemid IN (220045, 220210, 220277, 220181) AND isfinite(valuenum)
WINDOW so_far AS (PARTITION BY subject_id, itemid ORDER BY charttime NULLS LAST, row_id)
