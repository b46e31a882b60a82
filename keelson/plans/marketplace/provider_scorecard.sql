-- Bids of each provider, jobs bid on and booked, and contested jobs on which it was cheapest or dearest.
WITH d AS (
    SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
acc AS (
    SELECT * FROM d WHERE job_id IN (SELECT job_id FROM d GROUP BY job_id HAVING count(*) = 1)),
rows AS (
    SELECT provider_id AS p, count(*) AS num_bids, count(price_cents) AS priced,
           CAST(sum(price_cents) AS HUGEINT) AS cents FROM bids GROUP BY provider_id),
ranked AS (
    SELECT DISTINCT b.provider_id AS p, b.job_id, b.price_cents = j.low AS is_low, b.price_cents = j.high AS is_high,
           j.rivals > 1 AND b.price_cents IS NOT NULL AS contested
    FROM bids b JOIN (
        SELECT job_id, min(price_cents) AS low, max(price_cents) AS high,
               count(DISTINCT coalesce(provider_id, '')) FILTER (WHERE price_cents IS NOT NULL) AS rivals
        FROM bids GROUP BY job_id) j ON b.job_id = j.job_id),
jobs_of AS (
    SELECT p, count(DISTINCT job_id) AS jobs_bid,
           count(DISTINCT job_id) FILTER (WHERE job_id IN (
               SELECT job_id FROM acc WHERE booked_date IS NOT NULL)) AS jobs_booked,
           count(DISTINCT job_id) FILTER (WHERE contested) AS contested_jobs,
           count(DISTINCT job_id) FILTER (WHERE contested AND is_low) AS lowest_jobs,
           count(DISTINCT job_id) FILTER (WHERE contested AND is_high) AS highest_jobs
    FROM ranked GROUP BY p)
SELECT rows.p AS provider_id, num_bids,
       CASE WHEN priced > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced))
                                           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) END AS avg_bid,
       coalesce(jobs_bid, 0) AS jobs_bid, coalesce(jobs_booked, 0) AS jobs_booked,
       coalesce(contested_jobs, 0) AS contested_jobs, coalesce(lowest_jobs, 0) AS lowest_jobs,
       coalesce(highest_jobs, 0) AS highest_jobs
FROM rows LEFT JOIN jobs_of ON rows.p IS NOT DISTINCT FROM jobs_of.p
