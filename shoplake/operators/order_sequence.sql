-- order_sequence: continues the WITH clause of plans/warehouse.sql.
SELECT customer_id, order_id, order_date,
  row_number() OVER (PARTITION BY customer_id ORDER BY order_day ASC NULLS FIRST, order_id ASC) AS order_sequence
FROM known_order
