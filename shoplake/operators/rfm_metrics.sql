-- rfm_metrics: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, CAST((SELECT anchor_day FROM anchor) - last_sale_day AS BIGINT) AS recency_days,
  orders AS frequency, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS monetary FROM cust_spend
