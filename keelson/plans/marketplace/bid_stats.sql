-- Bids and mean price in dollars per job ID; cents are rounded half away from zero in integers.
SELECT job_id, CAST(count(job_id) AS BIGINT) AS num_bids,
       CAST(CAST(CASE WHEN count(price_cents) > 0 THEN
           sign(sum(price_cents)) * ((2 * abs(sum(price_cents)) + count(price_cents)) // (2 * count(price_cents)))
       END AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_payment
FROM bids GROUP BY job_id
