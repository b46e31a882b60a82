-- Users with exactly one booked job.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1))
SELECT CAST(count(*) AS BIGINT) AS single_booking_users FROM (
    SELECT user_id FROM acc WHERE booked_date IS NOT NULL GROUP BY user_id HAVING count(*) = 1)
