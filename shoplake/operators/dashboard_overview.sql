-- dashboard_overview: continues the WITH clause of plans/warehouse.sql.
SELECT (SELECT count(*) FROM order_total) AS total_orders,
  (SELECT count(DISTINCT customer_id) FROM order_total) AS total_customers,
  (SELECT CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 FROM order_total) AS total_revenue,
  (SELECT CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((2 * abs(sum(cx)) + CAST(count(cx) AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(count(cx) AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 FROM order_total) AS average_order_value,
  (SELECT count(*) FROM wh_products) AS total_products
