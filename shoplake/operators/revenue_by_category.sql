-- revenue_by_category: continues the WITH clause of plans/warehouse.sql.
SELECT pr.category, CAST(CASE WHEN sum(p.cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(p.cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS total_revenue
FROM purchase p JOIN wh_products pr USING (product_id) GROUP BY pr.category
