-- Id and label checks of the passenger tables.
WITH t AS (SELECT passenger_id, count(*) AS n FROM passenger_train GROUP BY passenger_id),
s AS (SELECT passenger_id, count(*) AS n FROM passenger_test GROUP BY passenger_id),
v AS (
    SELECT 'passenger_train' AS table_name, 'null_id' AS "check",
           coalesce(sum(n) FILTER (WHERE passenger_id IS NULL), 0) AS violations FROM t
    UNION ALL
    SELECT 'passenger_train', 'duplicate_id', count(*) FILTER (WHERE passenger_id IS NOT NULL AND n > 1) FROM t
    UNION ALL
    SELECT 'passenger_test', 'null_id', coalesce(sum(n) FILTER (WHERE passenger_id IS NULL), 0) FROM s
    UNION ALL
    SELECT 'passenger_test', 'duplicate_id', count(*) FILTER (WHERE passenger_id IS NOT NULL AND n > 1) FROM s
    UNION ALL
    SELECT 'both', 'shared_id', count(*) FROM (
        SELECT DISTINCT passenger_id FROM passenger_train WHERE passenger_id IS NOT NULL
        INTERSECT SELECT DISTINCT passenger_id FROM passenger_test)
    UNION ALL
    SELECT 'passenger_train', 'label_not_0_1',
           count(*) FILTER (WHERE survived IS NULL OR survived NOT IN (0, 1)) FROM passenger_train)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
