SELECT icustay_id, count(row_id) AS n_notes, string_agg(text, chr(10) ORDER BY charttime, row_id) AS chartext
FROM icustays s
LEFT JOIN noteevents n
    ON n.hadm_id = s.hadm_id AND text IS NOT NULL
    AND charttime >= intime AND charttime < intime + INTERVAL 24 HOURS
    AND lower(trim(category, ' ')) IS DISTINCT FROM 'discharge summary'
GROUP BY icustay_id
