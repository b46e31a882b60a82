-- Per posting month: posted, booked, booked within five days, and both shares of posted.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
p AS (SELECT month(posted_date) AS m, count(*) AS posted, count(booked_date) AS booked,
             count(*) FILTER (WHERE booked_date IS NOT NULL
                              AND datediff('day', posted_date, booked_date) <= 5) AS b5
      FROM acc WHERE posted_date IS NOT NULL GROUP BY 1)
SELECT monthname(make_date(2000, m, 1)) AS month, CAST(m AS INTEGER) AS month_num,
       CAST(posted AS BIGINT) AS posted, CAST(booked AS BIGINT) AS booked,
       CAST(CAST((20000 * booked + posted) // (2 * posted) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS pct_booked,
       CAST(b5 AS BIGINT) AS booked_5day,
       CAST(CAST((20000 * b5 + posted) // (2 * posted) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(7, 2)) AS pct_booked_5day
FROM p WHERE b5 >= 1
