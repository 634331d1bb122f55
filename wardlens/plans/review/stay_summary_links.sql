SELECT subject_id, icustay_id, row_id AS note_row_id, s.hadm_id IS NOT DISTINCT FROM n.hadm_id AS same_admission
FROM icustays s JOIN noteevents n USING (subject_id)
WHERE category = 'Discharge summary'
