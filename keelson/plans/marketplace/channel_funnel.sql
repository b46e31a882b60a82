-- Users per channel who signed up, posted, got bids, booked, and booked in two or more months.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
cats AS (
    SELECT user_id, min(channel) AS channel FROM (SELECT DISTINCT user_id, channel FROM categories)
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1)
SELECT channel, count(*) AS users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM acc)) AS posted,
       count(*) FILTER (WHERE user_id IN (
           SELECT user_id FROM acc WHERE job_id IN (SELECT job_id FROM bids))) AS got_bids,
       count(*) FILTER (WHERE user_id IN (
           SELECT user_id FROM acc WHERE booked_date IS NOT NULL)) AS booked,
       count(*) FILTER (WHERE user_id IN (
           SELECT user_id FROM acc GROUP BY user_id
           HAVING count(DISTINCT date_trunc('month', booked_date)) > 1)) AS repeat_booked
FROM cats GROUP BY channel
