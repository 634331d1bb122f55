SELECT icustay_id, if(train = 1, 'train', 'test') AS split, mort_icu
FROM adult_icu
WHERE train IN (0, 1)
