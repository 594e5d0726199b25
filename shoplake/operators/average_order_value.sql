-- average_order_value: continues the WITH clause of plans/warehouse.sql.
SELECT CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((2 * abs(sum(cx)) + CAST(count(cx) AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(count(cx) AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 AS average_order_value FROM order_total
