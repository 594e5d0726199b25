-- product_rank_in_category: continues the WITH clause of plans/warehouse.sql.
,
g AS (SELECT pr.category, pr.product_name, sum(p.cx) AS cx FROM purchase p JOIN wh_products pr USING (product_id)
      GROUP BY pr.category, pr.product_name)
SELECT category, product_name, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue,
  dense_rank() OVER (PARTITION BY category ORDER BY cx DESC NULLS LAST) AS rank_in_category FROM g
