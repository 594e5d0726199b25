-- churned_customers: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, first_day AS first_order_date, last_day AS last_order_date,
  CAST((SELECT anchor_day FROM anchor) - last_day AS BIGINT) AS days_since_last_order
FROM cust_days WHERE (SELECT anchor_day FROM anchor) - last_day > 180
