-- customer_ltv_rank: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS lifetime_value, rank() OVER (ORDER BY cx DESC NULLS LAST) AS ltv_rank FROM cust_spend
