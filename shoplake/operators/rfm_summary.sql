-- rfm_summary: continues the WITH clause of plans/warehouse.sql.
SELECT segment AS rfm_segment, count(*) AS customer_count,
  CAST((2 * sum(cx) + count(cx) * 100000000000) // (2 * count(cx) * 100000000000) AS DOUBLE) / 100 AS avg_monetary
FROM customer_segment GROUP BY segment
