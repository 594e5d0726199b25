-- primary_key_conflicts: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", r.k AS key_value, r.row_count, d.distinct_rows FROM (SELECT customer_id AS k, count(*) AS row_count FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r JOIN (SELECT customer_id AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean_customers) WHERE customer_id IS NOT NULL GROUP BY 1) d USING (k)
UNION ALL SELECT 'products' AS "table", r.k AS key_value, r.row_count, d.distinct_rows FROM (SELECT product_id AS k, count(*) AS row_count FROM clean_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r JOIN (SELECT product_id AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean_products) WHERE product_id IS NOT NULL GROUP BY 1) d USING (k)
UNION ALL SELECT 'orders' AS "table", r.k AS key_value, r.row_count, d.distinct_rows FROM (SELECT order_id AS k, count(*) AS row_count FROM clean_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r JOIN (SELECT order_id AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean_orders) WHERE order_id IS NOT NULL GROUP BY 1) d USING (k)
UNION ALL SELECT 'order_items' AS "table", r.k AS key_value, r.row_count, d.distinct_rows FROM (SELECT item_id AS k, count(*) AS row_count FROM clean_order_items WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r JOIN (SELECT item_id AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean_order_items) WHERE item_id IS NOT NULL GROUP BY 1) d USING (k)
