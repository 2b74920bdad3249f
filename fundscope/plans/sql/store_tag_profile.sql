-- Per store and tag name of its fundings: units sold of the fundings that carry the name.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
own AS (SELECT DISTINCT funding_id, store_id FROM fundings WHERE store_id IN (SELECT store_id FROM stores)),
carried AS (
  SELECT DISTINCT own.store_id, own.funding_id, t.tag_name
  FROM own JOIN funding_tags ft ON ft.funding_id = own.funding_id JOIN tags t ON t.tag_id = ft.tag_id
  WHERE t.tag_name IS NOT NULL
)
SELECT c.store_id, c.tag_name, sum(coalesce(p.qty, 0))::BIGINT AS units
FROM carried c LEFT JOIN p ON p.funding_id = c.funding_id
GROUP BY c.store_id, c.tag_name
