-- cohort_assignment: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, strftime(first_day, '%Y-%m') AS cohort_month FROM cust_days
