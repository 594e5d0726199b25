-- spend_tier_summary: continues the WITH clause of plans/warehouse.sql.
,
t AS (
SELECT customer_id, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS total_spend,
  CASE WHEN cx > 1000000000000000000 THEN 'High' WHEN cx >= 400000000000000000 THEN 'Medium' ELSE 'Low' END AS spend_tier
FROM cust_spend)
SELECT spend_tier, count(*) AS customer_count FROM t GROUP BY 1
