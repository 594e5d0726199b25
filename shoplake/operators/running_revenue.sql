-- running_revenue: continues the WITH clause of plans/warehouse.sql.
,
d AS (SELECT order_day, sum(cx) AS cx FROM order_total GROUP BY order_day),
r AS (SELECT order_day, cx, sum(cx) OVER (ORDER BY order_day ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM d)
SELECT order_day AS order_date, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, CAST(CASE WHEN run < 0 THEN -1 ELSE 1 END * ((abs(run) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS running_revenue FROM r
