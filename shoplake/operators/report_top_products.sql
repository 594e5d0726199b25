-- report_top_products: continues the WITH clause of plans/warehouse.sql.
SELECT p.product_id, pr.product_name, CAST(CASE WHEN sum(p.cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(p.cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, sum(p.quantity) AS units_sold
FROM purchase p JOIN wh_products pr USING (product_id) GROUP BY p.product_id, pr.product_name
ORDER BY revenue DESC NULLS LAST, p.product_id LIMIT 10
