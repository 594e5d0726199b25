-- repeat_customers: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, count(*) AS order_count FROM known_order GROUP BY customer_id HAVING count(*) > 1
