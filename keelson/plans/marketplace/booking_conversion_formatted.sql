-- The monthly conversion report as right-aligned display text.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
p AS (SELECT month(posted_date) AS m, count(*) AS posted, count(booked_date) AS booked,
             count(*) FILTER (WHERE booked_date IS NOT NULL
                              AND datediff('day', posted_date, booked_date) <= 5) AS b5
      FROM acc WHERE posted_date IS NOT NULL GROUP BY 1),
r AS (SELECT m, posted, booked, b5,
             CAST(CAST((20000 * booked + posted) // (2 * posted) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS r1,
             CAST(CAST((20000 * b5 + posted) // (2 * posted) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS r5
      FROM p WHERE b5 >= 1)
SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS position,
       printf('%9s', monthname(make_date(2000, m, 1))) AS month,
       printf('%4s', CAST(posted AS VARCHAR)) AS posted,
       printf('%4s', CAST(booked AS VARCHAR)) AS booked,
       printf('%8s', CAST(r1 AS VARCHAR) || ' %') AS pct_booked,
       printf('%8s', CAST(b5 AS VARCHAR)) AS booked_5day,
       printf('%12s', CAST(r5 AS VARCHAR) || ' %') AS pct_booked_5day
FROM r
