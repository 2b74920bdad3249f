-- Per funding: distinct buyers, orders, units and first and last order time.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases)
SELECT funding_id, count(DISTINCT user_id)::BIGINT AS buyers, count(*)::BIGINT AS orders,
       sum(coalesce(qty, 0))::BIGINT AS units, min(ordered_at) AS first_order, max(ordered_at) AS last_order
FROM p GROUP BY funding_id
