-- Warm when the user has purchase-history rows (orders of existing fundings with links to existing tags).
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
h AS (
  SELECT p.user_id, count(DISTINCT (p.funding_id, coalesce(t.tag_name, chr(0) || 'null'))) AS history_rows
  FROM p JOIN fundings f ON p.funding_id = f.funding_id
  JOIN funding_tags ft ON f.funding_id = ft.funding_id
  JOIN tags t ON ft.tag_id = t.tag_id
  GROUP BY p.user_id
)
SELECT u.user_id, CASE WHEN coalesce(h.history_rows, 0) > 0 THEN 'warm' ELSE 'cold' END AS route,
       coalesce(h.history_rows, 0)::BIGINT AS history_rows
FROM users u LEFT JOIN h ON u.user_id = h.user_id
