-- Rows, distinct rows, distinct non-NULL first-column values and NULL first-column rows per table.
SELECT 'users' AS table_name, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users))::BIGINT AS distinct_rows,
       count(DISTINCT user_id)::BIGINT AS key_values, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS key_nulls FROM users
UNION ALL SELECT 'stores', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)), count(DISTINCT store_id), count(*) FILTER (WHERE store_id IS NULL) FROM stores
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), count(DISTINCT product_id), count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'fundings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fundings)), count(DISTINCT funding_id), count(*) FILTER (WHERE funding_id IS NULL) FROM fundings
UNION ALL SELECT 'tags', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)), count(DISTINCT tag_id), count(*) FILTER (WHERE tag_id IS NULL) FROM tags
UNION ALL SELECT 'funding_tags', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM funding_tags)), count(DISTINCT funding_id), count(*) FILTER (WHERE funding_id IS NULL) FROM funding_tags
UNION ALL SELECT 'funding_images', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM funding_images)), count(DISTINCT image_id), count(*) FILTER (WHERE image_id IS NULL) FROM funding_images
UNION ALL SELECT 'purchases', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL) FROM purchases
UNION ALL SELECT 'reviews', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)), count(DISTINCT review_id), count(*) FILTER (WHERE review_id IS NULL) FROM reviews
