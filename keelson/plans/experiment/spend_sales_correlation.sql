-- Correlation of cost and sales over city-days with paid clicks and both values present.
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
pts AS (SELECT * FROM panel WHERE ad_clicks > 0 AND cost_clicks IS NOT NULL AND NOT isnan(cost_clicks)
        AND sales IS NOT NULL AND NOT isnan(sales))
SELECT CAST(count(*) AS BIGINT) AS num_points,
       CASE WHEN count(*) >= 2 AND var_samp(cost_clicks) > 0 AND var_samp(sales) > 0
            THEN corr(cost_clicks, sales) END AS correlation
FROM pts
