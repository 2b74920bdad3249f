-- Per store: fundings, active fundings, distinct buyers and units of its fundings' orders.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
f AS (SELECT * FROM fundings WHERE store_id IN (SELECT store_id FROM stores)),
counts AS (
  SELECT store_id, count(*) AS fundings, sum(CASE WHEN status = '진행중' THEN 1 ELSE 0 END) AS active_fundings
  FROM f GROUP BY store_id
),
sales AS (
  SELECT f.store_id, count(DISTINCT p.user_id) AS buyers, sum(coalesce(p.qty, 0)) AS units
  FROM p JOIN f ON p.funding_id = f.funding_id GROUP BY f.store_id
)
SELECT s.store_id, coalesce(c.fundings, 0)::BIGINT AS fundings, coalesce(c.active_fundings, 0)::BIGINT AS active_fundings,
       coalesce(x.buyers, 0)::BIGINT AS buyers, coalesce(x.units, 0)::BIGINT AS units
FROM (SELECT DISTINCT store_id FROM stores) s
LEFT JOIN counts c ON s.store_id = c.store_id
LEFT JOIN sales x ON s.store_id = x.store_id
