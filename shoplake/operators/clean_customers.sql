-- clean_customers: continues the WITH clause of plans/warehouse.sql.
SELECT * FROM clean_customers
