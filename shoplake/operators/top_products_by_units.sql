-- top_products_by_units: continues the WITH clause of plans/warehouse.sql.
SELECT p.product_id, pr.product_name, sum(p.quantity) AS units_sold
FROM purchase p JOIN wh_products pr USING (product_id) GROUP BY p.product_id, pr.product_name
ORDER BY units_sold DESC NULLS LAST, p.product_id LIMIT 15
