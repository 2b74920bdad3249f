-- Per funding type, the ten fundings with the most units ordered.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
per AS (
  SELECT p.funding_id, any_value(f.funding_type) AS funding_type, sum(coalesce(p.qty, 0))::BIGINT AS units,
         count(*)::BIGINT AS orders
  FROM p JOIN fundings f ON p.funding_id = f.funding_id GROUP BY p.funding_id
)
SELECT funding_type, rank, funding_id, units, orders FROM (
  SELECT funding_type, (row_number() OVER (PARTITION BY funding_type ORDER BY units DESC, funding_id))::INTEGER AS rank,
         funding_id, units, orders FROM per
) WHERE rank <= 10
