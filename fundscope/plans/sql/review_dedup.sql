-- One row per review.
SELECT DISTINCT ON (review_id) review_id, product_id, user_id, rating, content, created_at FROM reviews
