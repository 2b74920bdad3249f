-- Orders, buyers and units per funding and calendar day.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases)
SELECT funding_id, CAST(ordered_at AS DATE) AS day, count(*)::BIGINT AS orders,
       count(DISTINCT user_id)::BIGINT AS buyers, sum(coalesce(qty, 0))::BIGINT AS units
FROM p GROUP BY funding_id, CAST(ordered_at AS DATE)
