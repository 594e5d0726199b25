-- previous_month_revenue: continues the WITH clause of plans/warehouse.sql.
,
m AS (SELECT year_month, sum(cx) AS cx FROM order_total GROUP BY year_month),
l AS (SELECT year_month, cx, lag(cx) OVER (ORDER BY year_month ASC NULLS FIRST) AS prev FROM m)
SELECT year_month, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, CAST(CASE WHEN prev < 0 THEN -1 ELSE 1 END * ((abs(prev) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS previous_month_revenue FROM l
