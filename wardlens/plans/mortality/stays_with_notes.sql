SELECT icustay_id, s.train AS train_x, s.mort_icu AS mort_icu_x,
       note_id, n.train AS train_y, n.mort_icu AS mort_icu_y, chartext
FROM adult_icu s LEFT JOIN adult_notes n USING (icustay_id)
