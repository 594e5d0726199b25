-- monthly_revenue: continues the WITH clause of plans/warehouse.sql.
SELECT year_month, CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue FROM order_total GROUP BY year_month
