-- One row per funding and broken rule.
WITH f AS (
  SELECT *, store_id IN (SELECT store_id FROM stores) AS known_store,
         product_id IN (SELECT product_id FROM products) AS known_product FROM fundings
)
SELECT funding_id, 'unknown_store' AS problem FROM f WHERE NOT coalesce(known_store, false)
UNION ALL SELECT funding_id, 'unknown_product' FROM f WHERE NOT coalesce(known_product, false)
UNION ALL SELECT funding_id, 'end_missing' FROM f WHERE end_date IS NULL
UNION ALL SELECT funding_id, 'end_before_start' FROM f WHERE end_date < start_date
UNION ALL SELECT funding_id, 'status_unknown' FROM f WHERE status IS NULL OR status NOT IN ('진행중', '종료', '오픈예정', '취소')
UNION ALL SELECT funding_id, 'name_missing' FROM f WHERE funding_name IS NULL OR regexp_replace(funding_name, '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = ''
UNION ALL SELECT funding_id, 'price_missing' FROM f WHERE sale_price IS NULL
UNION ALL SELECT funding_id, 'desc_too_long' FROM f WHERE length(funding_desc) > 4000
