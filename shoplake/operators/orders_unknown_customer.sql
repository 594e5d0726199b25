-- orders_unknown_customer: continues the WITH clause of plans/warehouse.sql.
,
oc AS (
  SELECT regexp_replace(customer_id, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g') AS s, customer_id AS raw FROM orders_raw
)
SELECT count(*) AS unknown_customer_orders FROM oc
WHERE NOT (raw IS NULL OR regexp_full_match(raw, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*(NULL|null|NA|N/A|n/a|NaN|nan|None)?[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]*'))
  AND (NOT regexp_full_match(s, '[+-]?[0-9]+(\.0)?')
       OR try_cast(regexp_replace(s, '\.0$', '') AS BIGINT) IS NULL
       OR try_cast(regexp_replace(s, '\.0$', '') AS BIGINT) NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL))
