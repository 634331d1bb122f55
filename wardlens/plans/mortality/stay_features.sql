SELECT * EXCLUDE (train, mort_icu)
FROM adult_icu
