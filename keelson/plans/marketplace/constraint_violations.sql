-- NOT NULL and primary-key violations of the raw jobs and categories.
WITH v AS (
    SELECT 'jobs' AS table_name, 'user_id' AS column_name, 'not_null' AS rule,
           count(*) FILTER (WHERE user_id IS NULL) AS violations FROM jobs
    UNION ALL
    SELECT 'jobs', 'job_id', 'null_key', count(*) FILTER (WHERE job_id IS NULL) FROM jobs
    UNION ALL
    SELECT 'jobs', 'job_id', 'duplicate_key',
           (SELECT count(*) FROM (SELECT job_id FROM jobs WHERE job_id IS NOT NULL
                                  GROUP BY job_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'categories', 'user_id', 'null_key', count(*) FILTER (WHERE user_id IS NULL) FROM categories
    UNION ALL
    SELECT 'categories', 'user_id', 'duplicate_key',
           (SELECT count(*) FROM (SELECT user_id FROM categories WHERE user_id IS NOT NULL
                                  GROUP BY user_id HAVING count(*) > 1)))
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM v
