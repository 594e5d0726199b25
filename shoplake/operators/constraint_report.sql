-- constraint_report: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", 'primary_key' AS "check", (SELECT count(*) - count(DISTINCT customer_id) FROM clean_customers) AS "count"
UNION ALL SELECT 'customers', 'not_null', (SELECT count(*) FROM clean_customers WHERE customer_name IS NULL)
UNION ALL SELECT 'customers', 'allowed_values', (SELECT count(*) FROM clean_customers WHERE customer_type IS NOT NULL AND customer_type NOT IN ('REGULAR', 'PREMIUM', 'VIP'))
UNION ALL SELECT 'products', 'primary_key', (SELECT count(*) - count(DISTINCT product_id) FROM clean_products)
UNION ALL SELECT 'products', 'not_null', (SELECT count(*) FROM clean_products WHERE product_name IS NULL)
UNION ALL SELECT 'orders', 'primary_key', (SELECT count(*) - count(DISTINCT order_id) FROM clean_orders)
UNION ALL SELECT 'orders', 'allowed_values', (SELECT count(*) FROM clean_orders WHERE status IS NOT NULL AND status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'))
UNION ALL SELECT 'orders', 'foreign_key', (SELECT count(*) FROM clean_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'order_items', 'primary_key', (SELECT count(*) - count(DISTINCT item_id) FROM clean_order_items)
UNION ALL SELECT 'order_items', 'not_null', (SELECT count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL) FROM clean_order_items)
UNION ALL SELECT 'order_items', 'foreign_key', (SELECT count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL))
                                                  + count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL)) FROM clean_order_items)
