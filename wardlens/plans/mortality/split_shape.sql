WITH labelled(table_name, train, label) AS (
    SELECT 'adult_icu', train, mort_icu FROM adult_icu
    UNION ALL SELECT 'adult_notes', train, mort_icu FROM adult_notes
    UNION ALL SELECT 'hypertension_patients', train, hypertension FROM hypertension_patients
),
found AS (SELECT *, CASE train WHEN 1 THEN 'train' WHEN 0 THEN 'test' ELSE 'neither' END AS split FROM labelled),
wanted AS (
    SELECT table_name, unnest(['train', 'test', 'neither']) AS split
    FROM (SELECT unnest(['adult_icu', 'adult_notes', 'hypertension_patients']) AS table_name)
)
SELECT table_name, split, count(found.split) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       n_rows - n_positive - n_negative AS n_unlabelled
FROM wanted LEFT JOIN found USING (table_name, split)
GROUP BY table_name, split
