-- refresh_counts: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", 'raw' AS stage, (SELECT count(*) FROM customers_raw) AS row_count
UNION ALL SELECT 'products', 'raw', (SELECT count(*) FROM products_raw)
UNION ALL SELECT 'orders', 'raw', (SELECT count(*) FROM orders_raw)
UNION ALL SELECT 'order_items', 'raw', (SELECT count(*) FROM order_items_raw)
UNION ALL SELECT 'customers', 'cleaned', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'products', 'cleaned', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders', 'cleaned', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'order_items', 'cleaned', (SELECT count(*) FROM clean_order_items)
UNION ALL SELECT 'customers', 'loaded', (SELECT count(*) FROM wh_customers)
UNION ALL SELECT 'products', 'loaded', (SELECT count(*) FROM wh_products)
UNION ALL SELECT 'orders', 'loaded', (SELECT count(*) FROM wh_orders)
UNION ALL SELECT 'order_items', 'loaded', (SELECT count(*) FROM wh_order_items)
