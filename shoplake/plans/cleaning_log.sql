-- cleaning_log: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", 'duplicate_rows_removed' AS "check", (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM clean_customers) AS "count"
UNION ALL SELECT 'customers', 'invalid_emails_flagged', (SELECT count(*) FROM clean_customers WHERE NOT email_valid)
UNION ALL SELECT 'products', 'duplicate_rows_removed', (SELECT count(*) FROM products_raw) - (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'products', 'product_names_normalized', (SELECT count(*) FROM clean_products_flagged WHERE raw_name IS NOT NULL AND raw_name <> product_name)
UNION ALL SELECT 'orders', 'duplicate_rows_removed', (SELECT count(*) FROM orders_raw) - (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'orders', 'missing_customer_id_flagged', (SELECT count(*) FROM clean_orders WHERE customer_id_missing)
UNION ALL SELECT 'orders', 'date_format_fixed', (SELECT count(*) FROM clean_orders_flagged WHERE date_fixed)
UNION ALL SELECT 'orders', 'future_dated_orders_flagged', (SELECT count(*) FROM clean_orders WHERE is_future_dated)
UNION ALL SELECT 'order_items', 'duplicate_rows_removed', (SELECT count(*) FROM order_items_raw) - (SELECT count(*) FROM item_latest)
UNION ALL SELECT 'order_items', 'unparseable_numeric_rows_dropped', (SELECT count(*) FROM item_steps WHERE step = 'unparseable')
UNION ALL SELECT 'order_items', 'orphaned_order_id_rows_dropped', (SELECT count(*) FROM item_steps WHERE step = 'orphaned_order')
UNION ALL SELECT 'order_items', 'invalid_product_id_rows_dropped', (SELECT count(*) FROM item_steps WHERE step = 'unknown_product')
UNION ALL SELECT 'order_items', 'discount_over_100_capped', (SELECT count(*) FROM item_steps WHERE step IS NULL AND disc > 100)
