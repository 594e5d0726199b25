-- report_order_value: continues the WITH clause of plans/warehouse.sql.
SELECT CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((2 * abs(sum(cx)) + CAST(count(cx) AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(count(cx) AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 AS average_order_value, CAST(CASE WHEN min(cx) < 0 THEN -1 ELSE 1 END * ((abs(min(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS min_order_value,
  CAST(CASE WHEN max(cx) < 0 THEN -1 ELSE 1 END * ((abs(max(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS max_order_value, count(*) AS total_orders FROM order_total
