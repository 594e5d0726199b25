-- rejected_order_lines: continues the WITH clause of plans/warehouse.sql.
,
item_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ingested_at DESC) AS rn FROM order_items_raw
)
SELECT r.item_id, r.order_id, r.product_id, r.quantity, r.unit_price, r.discount_percent, r.ingested_at,
  CASE WHEN r.rn > 1 THEN 'superseded' ELSE s.step END AS reason
FROM item_ranked r LEFT JOIN item_steps s ON r.rn = 1 AND s.item_id = r.item_id
WHERE r.rn > 1 OR s.step IS NOT NULL
