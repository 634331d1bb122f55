SELECT *
FROM adult_icu
WHERE mort_icu IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (icustay_id, train, mort_icu))::DOUBLE)
