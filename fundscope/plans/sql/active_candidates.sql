-- Active fundings with an existing store, with store name, price and product rating.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
stats AS (
  SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_cnt
  FROM r WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id
)
SELECT f.funding_id, f.product_id, f.store_id, f.funding_type, f.funding_name,
       substring(f.funding_desc, 1, 4000) AS funding_desc, f.start_date, f.end_date, f.sale_price,
       f.target_qty, f.max_qty, f.current_qty, f.per_qty, f.status, f.created_at, s.store_name,
       f.sale_price AS price, coalesce(st.avg_rating, 0.0) AS avg_rating,
       coalesce(st.review_cnt, 0)::BIGINT AS review_cnt
FROM fundings f
JOIN stores s ON f.store_id = s.store_id
LEFT JOIN stats st ON f.product_id = st.product_id
WHERE f.status = '진행중'
