-- Per buying user: known or not, orders, distinct fundings, units, first and last order.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases)
SELECT p.user_id, p.user_id IN (SELECT user_id FROM users) AS known, count(*)::BIGINT AS orders,
       count(DISTINCT p.funding_id)::BIGINT AS fundings, sum(coalesce(p.qty, 0))::BIGINT AS units,
       min(p.ordered_at) AS first_order, max(p.ordered_at) AS last_order
FROM p GROUP BY p.user_id
