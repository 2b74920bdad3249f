-- The ten candidates of highest 0.7 * mean rating + 0.3 * urgency at 2025-07-01 12:00.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
stats AS (
  SELECT product_id, avg(rating) AS avg_rating
  FROM r WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id
),
c AS (
  SELECT f.funding_id, coalesce(st.avg_rating, 0.0) AS avg_rating,
         coalesce(greatest(floor(epoch_us(f.end_date - TIMESTAMP '2025-07-01 12:00:00') / 86400000000.0), 0), 0)::BIGINT AS days_left
  FROM fundings f JOIN stores s ON f.store_id = s.store_id
  LEFT JOIN stats st ON f.product_id = st.product_id
  WHERE f.status = '진행중'
),
scored AS (
  SELECT funding_id, avg_rating, days_left, 1.0 / (1.0 + days_left) AS urgency,
         0.7 * avg_rating + 0.3 * (1.0 / (1.0 + days_left)) AS score
  FROM c
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, funding_id))::INTEGER AS rank,
       funding_id, avg_rating, days_left, urgency, score
FROM scored
ORDER BY round(score, 9) DESC, funding_id
LIMIT 10
