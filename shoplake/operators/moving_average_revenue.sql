-- moving_average_revenue: continues the WITH clause of plans/warehouse.sql.
,
m AS (SELECT year_month, sum(cx) AS cx FROM order_total GROUP BY year_month),
w AS (SELECT year_month, cx,
        sum(cx) OVER (ORDER BY year_month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(cx) OVER (ORDER BY year_month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3 FROM m)
SELECT year_month, CAST(CASE WHEN cx < 0 THEN -1 ELSE 1 END * ((abs(cx) + 50000000000) // 100000000000) AS DOUBLE) / 100 AS revenue, CAST(CASE WHEN s3 < 0 THEN -1 ELSE 1 END * ((2 * abs(s3) + CAST(n3 AS HUGEINT) * 100000000000) // NULLIF(2 * CAST(n3 AS HUGEINT) * 100000000000, 0)) AS DOUBLE) / 100 AS moving_avg_3month FROM w
