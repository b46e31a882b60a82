-- Spellings of job areas and acquisition channels with their standard spelling.
WITH jd AS (SELECT DISTINCT user_id, job_id, posted_date, booked_date, area FROM jobs
            WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
cd AS (SELECT DISTINCT user_id, channel FROM categories WHERE user_id IS NOT NULL),
labels AS (
    SELECT 'jobs' AS table_name, area AS spelling FROM jd
    WHERE job_id IN (SELECT job_id FROM jd GROUP BY job_id HAVING count(*) = 1)
    UNION ALL
    SELECT 'categories', channel FROM cd WHERE user_id IN (SELECT user_id FROM cd GROUP BY user_id HAVING count(*) = 1)),
counts AS (
    SELECT table_name, spelling, trim(spelling, ' ') AS trimmed, count(*) AS num_rows
    FROM labels WHERE spelling IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT table_name, trimmed, row_number() OVER (
        PARTITION BY table_name, lower(trimmed) ORDER BY sum(num_rows) DESC, trimmed) AS place
    FROM counts GROUP BY table_name, trimmed)
SELECT c.table_name, spelling, r.trimmed AS standard, num_rows
FROM counts c JOIN ranked r ON r.table_name = c.table_name AND lower(r.trimmed) = lower(c.trimmed) AND r.place = 1
