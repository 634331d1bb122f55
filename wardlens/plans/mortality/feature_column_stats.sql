WITH cells AS (
    SELECT icustay_id, train, mort_icu, feature, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM adult_icu UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (icustay_id, train, mort_icu))))
),
stats AS (
    SELECT feature, count(v) FILTER (train = 1) AS n_values,
           min(v) FILTER (train = 1) AS min_value, max(v) FILTER (train = 1) AS max_value,
           avg(v) FILTER (train = 1) AS mean_value, stddev_samp(v) FILTER (train = 1) AS std_value,
           count(*) FILTER (train = 1 AND v IS NULL) AS n_missing
    FROM cells
    WHERE NOT regexp_matches(feature, '^(first|adult|eth|admtype)_')
    GROUP BY feature
)
SELECT feature, n_values, n_missing, min_value, max_value, mean_value, std_value,
       (SELECT count(*) FROM cells
        WHERE feature = stats.feature AND train = 0 AND (v < min_value OR v > max_value)) AS n_test_outside
FROM stats
