-- reconcile_cleaning_counts: continues the WITH clause of plans/warehouse.sql.
,
rc AS (
  SELECT 'customers' AS "table", (SELECT count(*) FROM customers_raw) AS raw_rows, (SELECT count(*) FROM clean_customers) AS cleaned_rows,
    (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM clean_customers) AS dropped_rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM products_raw), (SELECT count(*) FROM clean_products),
    (SELECT count(*) FROM products_raw) - (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM orders_raw), (SELECT count(*) FROM clean_orders),
    (SELECT count(*) FROM orders_raw) - (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items_raw), (SELECT count(*) FROM clean_order_items),
    (SELECT count(*) FROM order_items_raw) - (SELECT count(*) FROM item_latest) + (SELECT count(*) FROM item_steps WHERE step IS NOT NULL)
)
SELECT "table", raw_rows, cleaned_rows, dropped_rows, raw_rows = cleaned_rows + dropped_rows AS balanced FROM rc
