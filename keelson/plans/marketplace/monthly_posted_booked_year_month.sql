-- Posted and booked per calendar (year, month), every month with either, plus a total.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
p AS (SELECT year(posted_date) AS y, month(posted_date) AS m, count(*) AS n FROM acc
      WHERE posted_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT year(booked_date) AS y, month(booked_date) AS m, count(*) AS n FROM acc
      WHERE booked_date IS NOT NULL GROUP BY 1, 2),
det AS (
    SELECT CAST(coalesce(p.y, b.y) AS INTEGER) AS year, CAST(coalesce(p.m, b.m) AS INTEGER) AS month_num,
           false AS is_total, CAST(coalesce(p.n, 0) AS BIGINT) AS jobs_posted,
           CAST(coalesce(b.n, 0) AS BIGINT) AS jobs_booked
    FROM p FULL JOIN b ON p.y = b.y AND p.m = b.m)
SELECT * FROM det
UNION ALL
SELECT NULL, NULL, true, CAST(coalesce(sum(jobs_posted), 0) AS BIGINT),
       CAST(coalesce(sum(jobs_booked), 0) AS BIGINT) FROM det
