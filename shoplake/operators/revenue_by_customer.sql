-- revenue_by_customer: continues the WITH clause of plans/warehouse.sql.
SELECT c.customer_id, c.customer_name, CAST(CASE WHEN s.cx < 0 THEN -1 ELSE 1 END * ((abs(s.cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS total_revenue
FROM cust_spend s JOIN wh_customers c USING (customer_id)
