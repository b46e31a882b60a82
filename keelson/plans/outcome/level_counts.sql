-- Passengers per (attribute, level, outcome) for the six explanatory attributes.
WITH b AS (
    SELECT survived, CAST(pclass AS VARCHAR) AS pclass, sex, embarked,
           CASE WHEN sibsp = 0 AND parch = 0 THEN '1' ELSE '0' END AS alone,
           CASE WHEN length(cabin) > 0 THEN substr(cabin, 1, 1) END AS cabin_type,
           CASE WHEN age IS NULL OR isnan(age) THEN NULL
                WHEN age < 15 THEN 'Child' WHEN age < 30 THEN 'Twenties'
                WHEN age < 40 THEN 'Thirties' WHEN age < 50 THEN 'Forties'
                WHEN age < 60 THEN 'Fifties' ELSE 'Seniors' END AS age_bin
    FROM passenger_train),
l AS (
    SELECT 'pclass' AS attribute, pclass AS level, survived FROM b
    UNION ALL SELECT 'sex', sex, survived FROM b
    UNION ALL SELECT 'embarked', embarked, survived FROM b
    UNION ALL SELECT 'alone', alone, survived FROM b
    UNION ALL SELECT 'cabin_type', cabin_type, survived FROM b
    UNION ALL SELECT 'age_bin', age_bin, survived FROM b)
SELECT attribute, level, survived, CAST(count(*) AS BIGINT) AS num_rows FROM l
GROUP BY attribute, level, survived
