-- raw_row_counts: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers_raw' AS "table", (SELECT count(*) FROM customers_raw) AS row_count
UNION ALL SELECT 'products_raw', (SELECT count(*) FROM products_raw)
UNION ALL SELECT 'orders_raw', (SELECT count(*) FROM orders_raw)
UNION ALL SELECT 'order_items_raw', (SELECT count(*) FROM order_items_raw)
