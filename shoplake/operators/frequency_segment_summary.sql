-- frequency_segment_summary: continues the WITH clause of plans/warehouse.sql.
,
f AS (
SELECT customer_id, count(*) AS order_count,
  CASE WHEN count(*) = 1 THEN 'One-Time' WHEN count(*) <= 4 THEN 'Occasional' ELSE 'Loyal' END AS frequency_segment
FROM known_order GROUP BY customer_id)
SELECT frequency_segment, count(*) AS customer_count FROM f GROUP BY 1
