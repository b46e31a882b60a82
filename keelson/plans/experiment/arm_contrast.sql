-- Mean sales per calendar month in each arm and their difference.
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
rows AS (SELECT * FROM panel WHERE gma_group IS NOT NULL AND date IS NOT NULL
         AND sales IS NOT NULL AND NOT isnan(sales)),
m AS (SELECT month(date) AS m, avg(sales) FILTER (WHERE gma_group = 0) AS c,
             avg(sales) FILTER (WHERE gma_group = 1) AS t
      FROM rows GROUP BY 1)
SELECT monthname(make_date(2000, m, 1)) AS month, CAST(m AS INTEGER) AS month_num,
       c AS control_mean, t AS test_mean, t - c AS difference
FROM m
