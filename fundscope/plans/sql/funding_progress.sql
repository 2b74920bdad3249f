-- Recorded progress of every funding beside the units of its distinct orders.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases),
per AS (SELECT funding_id, sum(coalesce(qty, 0)) AS units, count(DISTINCT user_id) AS buyers FROM p GROUP BY funding_id)
SELECT f.funding_id, f.status, f.target_qty, f.current_qty, coalesce(per.units, 0)::BIGINT AS units_ordered,
       coalesce(per.buyers, 0)::BIGINT AS buyers,
       CASE WHEN f.target_qty > 0 THEN f.current_qty::DOUBLE / f.target_qty END AS progress,
       (f.current_qty - coalesce(per.units, 0))::BIGINT AS units_gap
FROM fundings f LEFT JOIN per ON f.funding_id = per.funding_id
