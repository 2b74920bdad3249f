-- Each user's three tag names of highest purchased quantity, ties by name.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
w AS (
  SELECT p.user_id, t.tag_name, sum(coalesce(p.qty, 0))::BIGINT AS qty
  FROM p JOIN fundings f ON p.funding_id = f.funding_id
  JOIN funding_tags ft ON f.funding_id = ft.funding_id
  JOIN tags t ON ft.tag_id = t.tag_id
  WHERE t.tag_name IS NOT NULL
  GROUP BY p.user_id, t.tag_name
)
SELECT user_id, rank, tag_name, qty FROM (
  SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY qty DESC, tag_name))::INTEGER AS rank, tag_name, qty FROM w
) WHERE rank <= 3
