-- Quartiles of bid prices and of prices per hour by job area and type of bid.
WITH d AS (SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
           WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
ranked AS (
    SELECT trim(area, ' ') AS trimmed, row_number() OVER (
        PARTITION BY lower(trim(area, ' ')) ORDER BY count(*) DESC, trim(area, ' ')) AS place
    FROM acc WHERE area IS NOT NULL GROUP BY trim(area, ' ')),
rows AS (
    SELECT r.trimmed AS area, lower(bid_type) AS bid_type, price_cents / 100 AS price,
           CASE WHEN hours > 0 AND NOT isnan(hours) THEN price_cents / 100 / hours END AS hourly
    FROM bids JOIN acc USING (job_id)
    LEFT JOIN ranked r ON lower(r.trimmed) = lower(trim(acc.area, ' ')) AND r.place = 1
    WHERE price_cents IS NOT NULL)
SELECT area, bid_type, count(*) AS num_bids, quantile_cont(price, 0.25) AS price_q25,
       quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price_q75,
       count(hourly) AS num_timed, quantile_cont(hourly, 0.25) AS hourly_q25,
       quantile_cont(hourly, 0.5) AS hourly_median, quantile_cont(hourly, 0.75) AS hourly_q75
FROM rows GROUP BY area, bid_type
