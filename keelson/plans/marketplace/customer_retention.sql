-- Bookers of each monthly cohort who book in every month from their first to the latest one.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
b AS (SELECT DISTINCT user_id, CAST(date_trunc('month', booked_date) AS DATE) AS month
      FROM acc WHERE booked_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM b GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(range(
        0, 1 + datediff('month', cohort_month, (SELECT max(month) FROM b)))) AS INTEGER) AS months_since
    FROM sizes),
seen AS (SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS n
         FROM b JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, coalesce(n, 0) AS customers,
       coalesce(n, 0) / cohort_size AS share
FROM grid LEFT JOIN seen USING (cohort_month, months_since)
