-- Per reviewed product: positive, negative, blank and total reviews.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT product_id,
       sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END)::BIGINT AS positive,
       sum(CASE WHEN rating >= 4 THEN 0 ELSE 1 END)::BIGINT AS negative,
       sum(CASE WHEN content IS NULL OR regexp_replace(content, '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') = '' THEN 1 ELSE 0 END)::BIGINT AS empty,
       count(*)::BIGINT AS total
FROM r GROUP BY product_id
