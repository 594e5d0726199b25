-- revenue_by_region: continues the WITH clause of plans/warehouse.sql.
SELECT nullif(upper(trim(o.region_code)), '') AS region_code, t.year_month,
  coalesce(nullif(upper(trim(o.region_code)), '') IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL'), false) AS known_region,
  CAST(CASE WHEN sum(cx) < 0 THEN -1 ELSE 1 END * ((abs(sum(cx)) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue
FROM order_total t JOIN wh_orders o USING (order_id) GROUP BY ALL
