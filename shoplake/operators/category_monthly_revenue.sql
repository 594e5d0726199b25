-- category_monthly_revenue: continues the WITH clause of plans/warehouse.sql.
SELECT pr.category, s.year_month, CAST(CASE WHEN sum(s.cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(s.cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue
FROM sale s JOIN wh_products pr USING (product_id) GROUP BY pr.category, s.year_month
