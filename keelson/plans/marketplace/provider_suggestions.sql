-- Providers with most experience in the area of each open job that have not bid on it.
WITH d AS (SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
           WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (SELECT job_id, booked_date, lower(trim(area, ' ')) AS area FROM d
        WHERE area IS NOT NULL AND job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
offers AS (SELECT DISTINCT job_id, provider_id FROM bids WHERE job_id IS NOT NULL AND provider_id IS NOT NULL),
experienced AS (
    SELECT area, provider_id, count(*) AS experience FROM offers JOIN acc USING (job_id)
    WHERE booked_date IS NOT NULL GROUP BY area, provider_id)
SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY experience DESC, provider_id) AS INTEGER) AS place,
       provider_id, experience
FROM acc JOIN experienced USING (area) ANTI JOIN offers USING (job_id, provider_id)
WHERE booked_date IS NULL
QUALIFY place <= 3
