-- Per exact tag name: fundings carrying it, distinct buyers and units of those fundings' orders.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
l AS (
  SELECT DISTINCT ft.funding_id, t.tag_name
  FROM funding_tags ft JOIN tags t ON ft.tag_id = t.tag_id
  WHERE t.tag_name IS NOT NULL AND ft.funding_id IN (SELECT funding_id FROM fundings)
),
carried AS (SELECT tag_name, count(DISTINCT funding_id) AS fundings FROM l GROUP BY tag_name),
sales AS (
  SELECT l.tag_name, count(DISTINCT p.user_id) AS buyers, sum(coalesce(p.qty, 0)) AS units
  FROM p JOIN l ON p.funding_id = l.funding_id GROUP BY l.tag_name
)
SELECT n.tag_name, coalesce(c.fundings, 0)::BIGINT AS fundings, coalesce(s.buyers, 0)::BIGINT AS buyers,
       coalesce(s.units, 0)::BIGINT AS units
FROM (SELECT DISTINCT tag_name FROM tags WHERE tag_name IS NOT NULL) n
LEFT JOIN carried c ON n.tag_name = c.tag_name
LEFT JOIN sales s ON n.tag_name = s.tag_name
