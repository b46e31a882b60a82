-- Panel rows and missing cells (NULL or NaN) over the six panel columns.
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
    FROM daily FULL JOIN ar ON daily.gma = ar.gma)
SELECT CAST(count(*) AS BIGINT) AS panel_rows,
       CAST(coalesce(sum(CAST(gma IS NULL AS INTEGER) + CAST(date IS NULL AS INTEGER)
                + CAST(gma_group IS NULL AS INTEGER) + CAST(ad_clicks IS NULL AS INTEGER)
                + CAST(cost_clicks IS NULL OR isnan(cost_clicks) AS INTEGER)
                + CAST(sales IS NULL OR isnan(sales) AS INTEGER)), 0) AS BIGINT) AS missing_cells
FROM panel
