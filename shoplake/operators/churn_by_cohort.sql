-- churn_by_cohort: continues the WITH clause of plans/warehouse.sql.
,
cc AS (
  SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
    count(*) FILTER (WHERE (SELECT anchor_day FROM anchor) - last_day > 180) AS churned_customers
  FROM cust_days GROUP BY 1
)
SELECT cohort_month, cohort_size, churned_customers, CAST((20000 * CAST(churned_customers AS HUGEINT) + cohort_size) // NULLIF(2 * CAST(cohort_size AS HUGEINT), 0) AS DOUBLE) / 100 AS churn_rate_percent FROM cc
