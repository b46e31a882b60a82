-- Jobs per bid count; the NULL job ID group gives a (0, 0) row.
SELECT bid_count, CAST(count(job_id) AS BIGINT) AS num_jobs
FROM (SELECT job_id, CAST(count(job_id) AS BIGINT) AS bid_count FROM bids GROUP BY job_id)
GROUP BY bid_count
