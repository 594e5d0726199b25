-- report_row_counts: continues the WITH clause of plans/warehouse.sql.
, retained AS (
  SELECT DISTINCT date_trunc('month', first_day) AS cohort,
    datediff('month', first_day, order_day) AS month_index
  FROM known_order JOIN cust_days USING (customer_id) WHERE order_day IS NOT NULL
)
SELECT unnest(['aov', 'segments', 'rfm']) AS report, unnest([
  1,
  (SELECT count(DISTINCT CAST(n > 1 AS INTEGER) + CAST(n >= 5 AS INTEGER)) FROM (SELECT count(*) AS n FROM known_order GROUP BY customer_id)),
  (SELECT count(DISTINCT segment) FROM customer_segment)]) AS row_count
UNION ALL SELECT 'retention', least(20, count(*)) FROM retained WHERE month_index <= 3
UNION ALL SELECT 'top_customers', least(10, count(*)) FROM cust_spend JOIN wh_customers USING (customer_id)
UNION ALL SELECT 'top_products', least(10, count(DISTINCT product_id)) FROM purchase JOIN wh_products USING (product_id)
UNION ALL SELECT 'category', count(*) FROM (SELECT DISTINCT category FROM purchase JOIN wh_products USING (product_id))
UNION ALL SELECT 'revenue', count(*) FROM (SELECT DISTINCT year_month FROM order_total)
