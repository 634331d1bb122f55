WITH features AS (
    SELECT column_name AS feature, ordinal_position AS place FROM information_schema.columns
    WHERE table_name = 'adult_icu' AND column_name NOT IN ('icustay_id', 'train', 'mort_icu')
), cells AS (
    SELECT icustay_id, feature, v
    FROM adult_icu UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (icustay_id, train, mort_icu))))
    WHERE train = 1 AND isfinite(v)
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_stays,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM cells a JOIN cells b USING (icustay_id)
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n_stays, 0) AS n_stays, correlation
FROM features a
JOIN features b ON a.place < b.place
LEFT JOIN measured ON (measured.feature_a, measured.feature_b) = (a.feature, b.feature)
