-- customer_order_stats: continues the WITH clause of plans/warehouse.sql.
SELECT c.customer_id, c.customer_name, count(DISTINCT o.order_id) AS order_count,
  CAST(CASE WHEN sum(p.cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(p.cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS total_spend, CAST(CASE WHEN sum(p.cx) < 0 THEN -1 ELSE 1 END * ((2 * abs(sum(p.cx)) + CAST(count(p.cx) AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(count(p.cx) AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 AS avg_line_value
FROM wh_customers c JOIN wh_orders o USING (customer_id) LEFT JOIN purchase p ON p.order_id = o.order_id
GROUP BY c.customer_id, c.customer_name
