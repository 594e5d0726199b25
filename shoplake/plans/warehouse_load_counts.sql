-- warehouse_load_counts: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", (SELECT count(*) FROM wh_customers) AS loaded_rows, (SELECT count(*) FROM clean_customers) - (SELECT count(*) FROM wh_customers) AS rejected_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM wh_products), (SELECT count(*) FROM clean_products) - (SELECT count(*) FROM wh_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM wh_orders), (SELECT count(*) FROM clean_orders) - (SELECT count(*) FROM wh_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM wh_order_items), (SELECT count(*) FROM clean_order_items) - (SELECT count(*) FROM wh_order_items)
