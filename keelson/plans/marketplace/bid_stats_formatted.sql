-- Bid count and the mean price as a right-aligned dollar label per job ID.
WITH s AS (
    SELECT job_id, CAST(count(job_id) AS BIGINT) AS num_bids,
           CAST(CAST(CASE WHEN count(price_cents) > 0 THEN
               sign(sum(price_cents)) * ((2 * abs(sum(price_cents)) + count(price_cents)) // (2 * count(price_cents)))
           END AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_payment
    FROM bids GROUP BY job_id)
SELECT job_id, num_bids, printf('%10s', coalesce('$' || CAST(avg_payment AS VARCHAR), '')) AS avg_payment
FROM s
