-- registration_cohorts: continues the WITH clause of plans/warehouse.sql.
, registered AS (
  SELECT customer_id, min(CAST(try_cast(registration_date AS TIMESTAMP) AS DATE)) AS day FROM clean_customers GROUP BY customer_id
)
SELECT strftime(r.day, '%Y-%m') AS registration_month, strftime(c.first_day, '%Y-%m') AS cohort_month, count(*) AS customers,
  avg(date_diff('day', r.day, c.first_day)) AS avg_days_to_first_order
FROM registered r LEFT JOIN cust_days c USING (customer_id) GROUP BY ALL
