-- cohort_retention: continues the WITH clause of plans/warehouse.sql.
,
act AS (
  SELECT k.customer_id, strftime(d.first_day, '%Y-%m') AS cohort_month,
    12 * (year(k.order_day) - year(d.first_day)) + (month(k.order_day) - month(d.first_day)) AS month_index
  FROM known_order k JOIN cust_days d USING (customer_id)
  WHERE k.order_day IS NOT NULL AND d.first_day IS NOT NULL
),
sz AS (SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM cust_days GROUP BY 1),
a AS (SELECT cohort_month, month_index, count(DISTINCT customer_id) AS active_customers
      FROM act WHERE month_index BETWEEN 0 AND 3 GROUP BY cohort_month, month_index)
SELECT a.cohort_month, a.month_index, a.active_customers, sz.cohort_size,
  CAST((20000 * CAST(a.active_customers AS HUGEINT) + sz.cohort_size) // NULLIF(2 * CAST(sz.cohort_size AS HUGEINT), 0) AS DOUBLE) / 100 AS retention_rate_percent
FROM a JOIN sz USING (cohort_month)
