-- Distinct bids with the area of their job and the first problem of each.
WITH d AS (SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
           WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (SELECT job_id AS known_id, area FROM d
        WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1))
SELECT b.*, area, CASE WHEN job_id IS NULL THEN 'no_job_id' WHEN known_id IS NULL THEN 'job_not_loaded'
                       WHEN price_cents IS NULL THEN 'no_price' END AS problem
FROM (SELECT DISTINCT job_id, provider_id, price_cents, hours, bid_type FROM bids) b
LEFT JOIN acc ON job_id = known_id
