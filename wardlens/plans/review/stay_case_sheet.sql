WITH diagnoses AS (
    SELECT hadm_id, icd9_code, long_title
    FROM diagnoses_icd d JOIN d_icd_diagnoses USING (icd9_code)
    WHERE seq_num = 1
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY d.row_id) = 1
),
summaries AS (
    SELECT hadm_id, row_id AS note_row_id, text AS discharge_summary
    FROM noteevents
    WHERE category = 'Discharge summary'
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY storetime DESC NULLS LAST, row_id DESC) = 1
),
ranges AS (
    SELECT icustay_id, min(valuenum) AS min_hr, max(valuenum) AS max_hr
    FROM chartevents
    WHERE itemid = 220045 AND isfinite(valuenum)
    GROUP BY icustay_id
)
SELECT icustay_id, (epoch_us(outtime) - epoch_us(intime)) // 1000000 AS icustay_seconds,
       icd9_code, long_title, note_row_id, discharge_summary, min_hr, max_hr
FROM icustays
LEFT JOIN diagnoses USING (hadm_id)
LEFT JOIN summaries USING (hadm_id)
LEFT JOIN ranges USING (icustay_id)
