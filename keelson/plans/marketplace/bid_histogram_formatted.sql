-- The histogram as display labels, numbered by bid count.
WITH h AS (
    SELECT bid_count, count(job_id) AS num_jobs
    FROM (SELECT job_id, count(job_id) AS bid_count FROM bids GROUP BY job_id)
    GROUP BY bid_count)
SELECT CAST(row_number() OVER (ORDER BY bid_count) AS INTEGER) AS position,
       printf('%3s bid(s)', CAST(bid_count AS VARCHAR)) AS bid_bin,
       printf('%5s', CAST(num_jobs AS VARCHAR)) AS num_jobs
FROM h
