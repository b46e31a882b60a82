-- Distinct users, posted and booked jobs per area and calendar month.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
m AS (SELECT area, month(posted_date) AS month_num, 1 AS posted, NULL AS booked FROM acc
      UNION ALL
      SELECT area, month(booked_date), NULL, 1 FROM acc WHERE booked_date IS NOT NULL),
u AS (SELECT area, count(DISTINCT user_id) AS num_users FROM acc GROUP BY area)
SELECT m.area, CAST(month_num AS INTEGER) AS month_num, any_value(num_users) AS num_users,
       CAST(sum(posted) AS BIGINT) AS posted, CAST(sum(booked) AS BIGINT) AS booked
FROM m JOIN u ON m.area IS NOT DISTINCT FROM u.area GROUP BY m.area, month_num
