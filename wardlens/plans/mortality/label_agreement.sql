SELECT split,
       count(DISTINCT s.icustay_id) AS n_stays,
       count(s.icustay_id) FILTER (note_id IS NULL) AS n_without_note,
       count(note_id) AS n_pairs,
       count(note_id) FILTER (s.mort_icu <> n.mort_icu) AS n_label_mismatch,
       count(note_id) FILTER (s.mort_icu IS NULL OR n.mort_icu IS NULL) AS n_label_null,
       count(note_id) FILTER (s.train IS DISTINCT FROM n.train) AS n_split_mismatch,
       count(DISTINCT s.icustay_id) FILTER (n.train = 1) AS n_with_training_note
FROM (SELECT unnest(['train', 'test', 'neither']) AS split)
LEFT JOIN adult_icu s ON split = CASE s.train WHEN 1 THEN 'train' WHEN 0 THEN 'test' ELSE 'neither' END
LEFT JOIN adult_notes n ON n.icustay_id = s.icustay_id
GROUP BY split
