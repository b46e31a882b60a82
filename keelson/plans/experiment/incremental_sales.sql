-- Sales that the ads added in the test cities over the ad spend there, with a 99% interval.
WITH sp AS (
    SELECT gma, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, ad_clicks, cost_clicks
    FROM (SELECT DISTINCT * FROM ad_spend)
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
sa AS (
    SELECT gma, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, sales
    FROM (SELECT DISTINCT * FROM gma_sales)
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
ar AS (SELECT DISTINCT gma, gma_group FROM geo_assignment),
daily AS (
    SELECT coalesce(sp.gma, sa.gma) AS gma, coalesce(sp.date, sa.date) AS date,
           sp.ad_clicks, sp.cost_clicks, sa.sales
    FROM sp FULL JOIN sa ON sp.gma = sa.gma AND sp.date = sa.date),
panel AS (
    SELECT coalesce(daily.gma, ar.gma) AS gma, daily.date, ar.gma_group,
           daily.ad_clicks, daily.cost_clicks, daily.sales
    FROM daily FULL JOIN ar ON daily.gma = ar.gma),
rows AS (
    SELECT *, date >= DATE '2014-03-02' AS tested FROM panel
    WHERE date IS NOT NULL AND gma_group IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales)
      AND cost_clicks IS NOT NULL AND NOT isnan(cost_clicks)),
city AS (
    SELECT gma, gma_group AS arm, avg(sales) FILTER (WHERE tested) - avg(sales) FILTER (WHERE NOT tested) AS change,
           sum(cost_clicks) FILTER (WHERE tested) AS cost, count(*) FILTER (WHERE tested) AS days
    FROM rows GROUP BY ALL HAVING change IS NOT NULL),
one AS (
    SELECT count(*) FILTER (WHERE arm = 1) AS n1, count(*) FILTER (WHERE arm = 0) AS n0,
           avg(change) FILTER (WHERE arm = 1) - avg(change) FILTER (WHERE arm = 0) AS lift,
           var_samp(change) FILTER (WHERE arm = 1) AS v1, var_samp(change) FILTER (WHERE arm = 0) AS v0,
           sum(days) FILTER (WHERE arm = 1) AS days, coalesce(sum(cost) FILTER (WHERE arm = 1), 0) AS spend
    FROM city)
SELECT n1 AS test_cities, n0 AS control_cities, lift, lift * days AS incremental_sales, spend AS ad_spend,
       lift * days / nullif(spend, 0) AS roas,
       (lift - 2.575829 * sqrt(v1 / n1 + v0 / n0)) * days / nullif(spend, 0) AS roas_low,
       (lift + 2.575829 * sqrt(v1 / n1 + v0 / n0)) * days / nullif(spend, 0) AS roas_high
FROM one
