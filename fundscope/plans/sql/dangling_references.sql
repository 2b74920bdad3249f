-- Per reference child -> parent: child rows with a value, and those without a parent row.
SELECT 'purchases.user_id' AS child, 'users.user_id' AS parent, count(user_id)::BIGINT AS rows,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))::BIGINT AS dangling FROM purchases
UNION ALL SELECT 'purchases.funding_id', 'fundings.funding_id', count(funding_id),
       count(*) FILTER (WHERE funding_id IS NOT NULL AND funding_id NOT IN (SELECT funding_id FROM fundings)) FROM purchases
UNION ALL SELECT 'reviews.product_id', 'products.product_id', count(product_id),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) FROM reviews
UNION ALL SELECT 'reviews.user_id', 'users.user_id', count(user_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)) FROM reviews
UNION ALL SELECT 'fundings.product_id', 'products.product_id', count(product_id),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) FROM fundings
UNION ALL SELECT 'fundings.store_id', 'stores.store_id', count(store_id),
       count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)) FROM fundings
UNION ALL SELECT 'products.store_id', 'stores.store_id', count(store_id),
       count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)) FROM products
UNION ALL SELECT 'funding_tags.funding_id', 'fundings.funding_id', count(funding_id),
       count(*) FILTER (WHERE funding_id IS NOT NULL AND funding_id NOT IN (SELECT funding_id FROM fundings)) FROM funding_tags
UNION ALL SELECT 'funding_tags.tag_id', 'tags.tag_id', count(tag_id),
       count(*) FILTER (WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT tag_id FROM tags)) FROM funding_tags
UNION ALL SELECT 'funding_images.funding_id', 'fundings.funding_id', count(funding_id),
       count(*) FILTER (WHERE funding_id IS NOT NULL AND funding_id NOT IN (SELECT funding_id FROM fundings)) FROM funding_images
