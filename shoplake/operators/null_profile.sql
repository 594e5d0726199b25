-- null_profile: continues the WITH clause of plans/warehouse.sql.
SELECT 'customers_raw' AS "table", 'customer_id' AS "column", (SELECT count(*) FROM customers_raw WHERE customer_id IS NULL) AS null_count
UNION ALL SELECT 'customers_raw' AS "table", 'customer_name' AS "column", (SELECT count(*) FROM customers_raw WHERE (customer_name IS NULL OR regexp_full_match(customer_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'customers_raw' AS "table", 'email' AS "column", (SELECT count(*) FROM customers_raw WHERE (email IS NULL OR regexp_full_match(email, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'customers_raw' AS "table", 'registration_date' AS "column", (SELECT count(*) FROM customers_raw WHERE (registration_date IS NULL OR regexp_full_match(registration_date, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'customers_raw' AS "table", 'customer_type' AS "column", (SELECT count(*) FROM customers_raw WHERE (customer_type IS NULL OR regexp_full_match(customer_type, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'products_raw' AS "table", 'product_id' AS "column", (SELECT count(*) FROM products_raw WHERE product_id IS NULL) AS null_count
UNION ALL SELECT 'products_raw' AS "table", 'product_name' AS "column", (SELECT count(*) FROM products_raw WHERE (product_name IS NULL OR regexp_full_match(product_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'products_raw' AS "table", 'category' AS "column", (SELECT count(*) FROM products_raw WHERE (category IS NULL OR regexp_full_match(category, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'products_raw' AS "table", 'subcategory' AS "column", (SELECT count(*) FROM products_raw WHERE (subcategory IS NULL OR regexp_full_match(subcategory, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'products_raw' AS "table", 'cost_price' AS "column", (SELECT count(*) FROM products_raw WHERE cost_price IS NULL) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'order_id' AS "column", (SELECT count(*) FROM orders_raw WHERE order_id IS NULL) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'customer_id' AS "column", (SELECT count(*) FROM orders_raw WHERE (customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'order_date' AS "column", (SELECT count(*) FROM orders_raw WHERE (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'status' AS "column", (SELECT count(*) FROM orders_raw WHERE (status IS NULL OR regexp_full_match(status, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'region_code' AS "column", (SELECT count(*) FROM orders_raw WHERE (region_code IS NULL OR regexp_full_match(region_code, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'orders_raw' AS "table", 'ingested_at' AS "column", (SELECT count(*) FROM orders_raw WHERE ingested_at IS NULL) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'item_id' AS "column", (SELECT count(*) FROM order_items_raw WHERE item_id IS NULL) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'order_id' AS "column", (SELECT count(*) FROM order_items_raw WHERE order_id IS NULL) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'product_id' AS "column", (SELECT count(*) FROM order_items_raw WHERE product_id IS NULL) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'quantity' AS "column", (SELECT count(*) FROM order_items_raw WHERE (quantity IS NULL OR regexp_full_match(quantity, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'unit_price' AS "column", (SELECT count(*) FROM order_items_raw WHERE unit_price IS NULL) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'discount_percent' AS "column", (SELECT count(*) FROM order_items_raw WHERE (discount_percent IS NULL OR regexp_full_match(discount_percent, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))) AS null_count
UNION ALL SELECT 'order_items_raw' AS "table", 'ingested_at' AS "column", (SELECT count(*) FROM order_items_raw WHERE ingested_at IS NULL) AS null_count
