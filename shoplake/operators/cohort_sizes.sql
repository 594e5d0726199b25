-- cohort_sizes: continues the WITH clause of plans/warehouse.sql.
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM cust_days GROUP BY 1
