-- Every recommendable funding as a camelCase record with its sorted tag names and image urls.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
stats AS (
  SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_cnt
  FROM r WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id
),
tl AS (
  SELECT ft.funding_id, list(t.tag_name ORDER BY t.tag_name ASC NULLS FIRST) AS tag_list
  FROM funding_tags ft JOIN tags t ON ft.tag_id = t.tag_id GROUP BY ft.funding_id
),
il AS (
  SELECT funding_id, list({'imageUrl': image_url} ORDER BY image_url ASC NULLS FIRST) AS images
  FROM funding_images WHERE funding_id IS NOT NULL GROUP BY funding_id
)
SELECT f.funding_id AS fundingId, f.product_id AS productId, f.store_id AS storeId, f.funding_type AS fundingType,
       f.funding_name AS fundingName, substring(f.funding_desc, 1, 4000) AS fundingDesc,
       strftime(f.start_date, '%Y-%m-%d') AS startDate, strftime(f.end_date, '%Y-%m-%d') AS endDate,
       f.sale_price AS salePrice, f.target_qty AS targetQty, f.max_qty AS maxQty, f.current_qty AS currentQty,
       f.per_qty AS perQty, f.status, strftime(f.created_at, '%Y-%m-%d') AS createdAt, s.store_name AS storeName,
       f.sale_price AS price, coalesce(st.avg_rating, 0.0) AS avgRating, coalesce(st.review_cnt, 0)::BIGINT AS reviewCnt,
       coalesce(tl.tag_list, []) AS tagList, coalesce(il.images, []) AS images
FROM fundings f
JOIN stores s ON f.store_id = s.store_id
LEFT JOIN stats st ON f.product_id = st.product_id
LEFT JOIN tl ON f.funding_id = tl.funding_id
LEFT JOIN il ON f.funding_id = il.funding_id
WHERE f.status = '진행중'
