-- Position, type and non-missing count per column of the labelled passengers.
WITH c AS (
    SELECT count(*) AS n,
           count(passenger_id) AS c1, count(survived) AS c2, count(pclass) AS c3, count(name) AS c4,
           count(sex) AS c5, count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS c6,
           count(sibsp) AS c7, count(parch) AS c8, count(ticket) AS c9,
           count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(fare)) AS c10,
           count(cabin) AS c11, count(embarked) AS c12
    FROM passenger_train)
SELECT position, column_name, data_type, CAST(non_missing AS BIGINT) AS non_missing,
       CAST(n AS BIGINT) AS row_count
FROM c, (VALUES (1, 'passenger_id', 'bigint'), (2, 'survived', 'int'), (3, 'pclass', 'int'),
                (4, 'name', 'string'), (5, 'sex', 'string'), (6, 'age', 'double'),
                (7, 'sibsp', 'int'), (8, 'parch', 'int'), (9, 'ticket', 'string'),
                (10, 'fare', 'double'), (11, 'cabin', 'string'), (12, 'embarked', 'string'))
         AS t(position, column_name, data_type),
     LATERAL (SELECT CASE position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
                                   WHEN 5 THEN c5 WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8
                                   WHEN 9 THEN c9 WHEN 10 THEN c10 WHEN 11 THEN c11
                                   ELSE c12 END AS non_missing)
