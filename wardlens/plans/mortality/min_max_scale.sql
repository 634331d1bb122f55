WITH continuous AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(mort|first|adult|eth|admtype)_')) FROM adult_icu
),
present AS (
    SELECT if(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*), NULL) FROM continuous
),
scaled AS (
    SELECT icustay_id,
           (COLUMNS(* EXCLUDE (icustay_id, train))
            - min(COLUMNS(* EXCLUDE (icustay_id, train))) FILTER (train = 1) OVER ())
           / nullif(max(COLUMNS(* EXCLUDE (icustay_id, train))) FILTER (train = 1) OVER ()
                    - min(COLUMNS(* EXCLUDE (icustay_id, train))) FILTER (train = 1) OVER (), 0)
    FROM present
)
SELECT icustay_id, train, mort_icu, scaled.age, COLUMNS('^(first|adult|eth|admtype)_'),
       scaled.* EXCLUDE (icustay_id, age)
FROM adult_icu JOIN scaled USING (icustay_id)
WHERE train IN (0, 1)
