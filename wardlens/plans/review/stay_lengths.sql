SELECT icustay_id, subject_id, hadm_id, (epoch_us(outtime) - epoch_us(intime)) // 1000000 AS icustay_seconds
FROM icustays
