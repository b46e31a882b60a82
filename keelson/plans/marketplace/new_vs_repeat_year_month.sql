-- New and repeat customers per calendar (year, month); earlier years count as earlier.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
bk AS (SELECT DISTINCT user_id, year(booked_date) * 100 + month(booked_date) AS ym FROM acc
       WHERE booked_date IS NOT NULL)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month_num,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM bk e WHERE e.user_id = bk.user_id AND e.ym < bk.ym)) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM bk e WHERE e.user_id = bk.user_id AND e.ym < bk.ym)) AS BIGINT) AS repeat_customers
FROM bk GROUP BY ym
