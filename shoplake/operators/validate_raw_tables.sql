-- validate_raw_tables: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers' AS "table", 'duplicate_rows' AS "check", (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw)) AS "count"
UNION ALL SELECT 'customers', 'missing_customer_name', (SELECT count(*) FROM customers_raw WHERE (customer_name IS NULL OR regexp_full_match(customer_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')))
UNION ALL SELECT 'customers', 'invalid_emails', (SELECT count(*) FROM customers_raw WHERE (email IS NULL OR regexp_full_match(email, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')) OR NOT regexp_full_match(regexp_replace(email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+@[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+\.[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+'))
UNION ALL SELECT 'products', 'duplicate_rows', (SELECT count(*) FROM products_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products_raw))
UNION ALL SELECT 'products', 'missing_product_name', (SELECT count(*) FROM products_raw WHERE (product_name IS NULL OR regexp_full_match(product_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')))
UNION ALL SELECT 'products', 'messy_name_whitespace', (SELECT count(*) FROM products_raw WHERE NOT (product_name IS NULL OR regexp_full_match(product_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')) AND regexp_matches(product_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]$'))
UNION ALL SELECT 'orders', 'duplicate_rows', (SELECT count(*) FROM orders_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_raw))
UNION ALL SELECT 'orders', 'missing_customer_id', (SELECT count(*) FROM orders_raw WHERE (customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')))
UNION ALL SELECT 'orders', 'invalid_date_format', (SELECT count(*) FROM orders_raw WHERE NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')) AND coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '%d-%m-%Y') END) IS NULL)
UNION ALL SELECT 'orders', 'future_dated_orders', (SELECT count(*) FROM orders_raw WHERE NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')) AND coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(regexp_replace(order_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '%d-%m-%Y') END) > TIMESTAMP '2026-08-09 00:00:00')
UNION ALL SELECT 'order_items', 'duplicate_rows', (SELECT count(*) FROM order_items_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items_raw))
UNION ALL SELECT 'order_items', 'orphaned_order_id', (SELECT count(*) FROM order_items_raw WHERE order_id NOT IN (SELECT order_id FROM orders_raw))
UNION ALL SELECT 'order_items', 'invalid_product_id', (SELECT count(*) FROM order_items_raw WHERE product_id NOT IN (SELECT product_id FROM products_raw))
UNION ALL SELECT 'order_items', 'negative_quantity', (SELECT count(*) FROM order_items_raw WHERE CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g') AS DOUBLE) END < 0)
UNION ALL SELECT 'order_items', 'zero_quantity', (SELECT count(*) FROM order_items_raw WHERE CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g') AS DOUBLE) END = 0)
UNION ALL SELECT 'order_items', 'quantity_stored_as_text', (SELECT count(*) FROM order_items_raw WHERE NOT (quantity IS NULL OR regexp_full_match(quantity, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*')) AND CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(quantity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g') AS DOUBLE) END IS NULL)
UNION ALL SELECT 'order_items', 'discount_over_100', (SELECT count(*) FROM order_items_raw WHERE CASE WHEN regexp_full_match(regexp_replace(replace(discount_percent, '%', ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(replace(discount_percent, '%', ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g') AS DOUBLE) END > 100)
