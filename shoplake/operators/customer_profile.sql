-- customer_profile: continues the WITH clause of plans/warehouse.sql.
, ordering AS (
  SELECT customer_id, count(*) AS order_count FROM known_order GROUP BY customer_id
), spending AS (
SELECT customer_id, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS total_spend,
  CASE WHEN cx > 1000000000000000000 THEN 'High' WHEN cx >= 400000000000000000 THEN 'Medium' ELSE 'Low' END AS spend_tier
FROM cust_spend
)
SELECT customer_id, order_count,
  CASE WHEN order_count >= 5 THEN 'Loyal' WHEN order_count >= 2 THEN 'Occasional' ELSE 'One-Time' END AS frequency_segment,
  total_spend, spend_tier, segment AS rfm_segment,
  coalesce((SELECT anchor_day FROM anchor) - last_day > 180, false) AS churned
FROM ordering JOIN cust_days USING (customer_id) LEFT JOIN spending USING (customer_id) LEFT JOIN customer_segment USING (customer_id)
