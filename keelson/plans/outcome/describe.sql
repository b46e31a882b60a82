-- Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.
WITH v AS (
    SELECT 'passenger_id' AS column_name, CAST(passenger_id AS DOUBLE) AS value FROM passenger_train
    UNION ALL SELECT 'survived', CAST(survived AS DOUBLE) FROM passenger_train
    UNION ALL SELECT 'pclass', CAST(pclass AS DOUBLE) FROM passenger_train
    UNION ALL SELECT 'age', age FROM passenger_train
    UNION ALL SELECT 'sibsp', CAST(sibsp AS DOUBLE) FROM passenger_train
    UNION ALL SELECT 'parch', CAST(parch AS DOUBLE) FROM passenger_train
    UNION ALL SELECT 'fare', fare FROM passenger_train),
ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value))
SELECT column_name, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ok GROUP BY column_name
