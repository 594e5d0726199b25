-- cohort_activity: continues the WITH clause of plans/warehouse.sql.
,
act AS (
  SELECT k.customer_id, strftime(d.first_day, '%Y-%m') AS cohort_month,
    12 * (year(k.order_day) - year(d.first_day)) + (month(k.order_day) - month(d.first_day)) AS month_index
  FROM known_order k JOIN cust_days d USING (customer_id)
  WHERE k.order_day IS NOT NULL AND d.first_day IS NOT NULL
)
SELECT cohort_month, month_index, count(DISTINCT customer_id) AS active_customers
FROM act WHERE month_index BETWEEN 0 AND 5 GROUP BY cohort_month, month_index
