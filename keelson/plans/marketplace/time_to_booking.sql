-- Kaplan-Meier share of jobs booked within a number of days, per area.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
p AS (SELECT * FROM acc WHERE posted_date IS NOT NULL),
t AS (
    SELECT area, booked_date IS NOT NULL AS is_booked, CAST(greatest(0, datediff('day', posted_date, coalesce(
        booked_date, (SELECT greatest(max(posted_date), max(booked_date)) FROM p)))) AS INTEGER) AS days FROM p),
e AS (SELECT area, days, count(*) AS booked FROM t WHERE is_booked GROUP BY ALL),
r AS (SELECT e.area, e.days, e.booked, (
          SELECT count(*) FROM t WHERE t.area IS NOT DISTINCT FROM e.area AND t.days >= e.days) AS at_risk FROM e)
SELECT area, days, at_risk, booked,
       1 - product(1 - booked / at_risk) OVER (PARTITION BY area ORDER BY days) AS share_booked
FROM r
