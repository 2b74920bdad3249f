-- Reviewed products missing from the product table, with review counts and latest review time.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT product_id, count(*)::BIGINT AS reviews, max(created_at) AS latest
FROM r WHERE product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
