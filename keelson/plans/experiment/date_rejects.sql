-- Raw rows per date text that is not a real YYYY-MM-DD date, per daily input.
WITH r AS (
    SELECT 'ad_spend' AS table_name, date FROM ad_spend
    UNION ALL
    SELECT 'gma_sales', date FROM gma_sales)
SELECT table_name, date AS date_text, CAST(count(*) AS BIGINT) AS num_rows
FROM r
WHERE NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
GROUP BY table_name, date
