-- order_totals: continues the WITH clause of plans/warehouse.sql.
SELECT order_id, customer_id, order_date, purchase_lines, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS order_value FROM order_total
