-- monthly_kpis: continues the WITH clause of plans/warehouse.sql.
,
m AS (
  SELECT year_month, sum(cx) AS cx, count(*) AS orders, count(DISTINCT customer_id) AS customers, count(cx) AS n_valued
  FROM order_total GROUP BY year_month
),
ml AS (SELECT *, lag(cx) OVER (ORDER BY year_month ASC NULLS FIRST) AS prev FROM m)
SELECT year_month, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, orders, customers, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((2 * abs(cx) + CAST(n_valued AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(n_valued AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 AS average_order_value,
  CASE WHEN prev <> 0 AND cx IS NOT NULL THEN CAST(CASE WHEN ((10000 * (cx - prev)) < 0) <> (prev < 0) AND (10000 * (cx - prev)) <> 0 THEN -1 ELSE 1 END * ((2 * abs((10000 * (cx - prev))) + abs(prev)) // (2 * abs(prev))) AS DOUBLE) / 100 END AS mom_growth_percent
FROM ml
