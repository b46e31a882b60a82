-- Month and weekday indicators and the period label per dated panel row.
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
SELECT gma, date, sales, monthname(date) AS month_name, dayname(date) AS weekday_name,
       CAST(month(date) = 1 AS INTEGER) AS january, CAST(month(date) = 2 AS INTEGER) AS february,
       CAST(month(date) = 3 AS INTEGER) AS march,
       CAST(isodow(date) = 1 AS INTEGER) AS monday, CAST(isodow(date) = 2 AS INTEGER) AS tuesday,
       CAST(isodow(date) = 3 AS INTEGER) AS wednesday, CAST(isodow(date) = 4 AS INTEGER) AS thursday,
       CAST(isodow(date) = 5 AS INTEGER) AS friday, CAST(isodow(date) = 6 AS INTEGER) AS saturday,
       CASE WHEN date < DATE '2014-03-02' THEN 'pre' ELSE 'test' END AS period
FROM panel WHERE date IS NOT NULL
