-- cohort_revenue: continues the WITH clause of plans/warehouse.sql.
,
cs AS (
  SELECT strftime(d.first_day, '%Y-%m') AS cohort_month,
    12 * (year(t.order_day) - year(d.first_day)) + (month(t.order_day) - month(d.first_day)) AS month_index,
    t.customer_id, t.cx
  FROM order_total t JOIN cust_days d USING (customer_id)
  WHERE t.customer_id IS NOT NULL AND t.order_day IS NOT NULL AND d.first_day IS NOT NULL
)
SELECT cohort_month, month_index, CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, count(DISTINCT customer_id) AS customers
FROM cs GROUP BY cohort_month, month_index
