SELECT *
FROM noteevents
WHERE category = 'Discharge summary'
