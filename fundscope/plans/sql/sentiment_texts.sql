-- Usable contents of each product's latest 100 reviews per sentiment, newest first, joined by a space.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
l AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS FIRST, review_id DESC) AS rank
  FROM r
)
SELECT product_id, CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END AS sentiment,
       string_agg(content, ' ' ORDER BY rank) AS text, count(*)::BIGINT AS n_reviews
FROM l WHERE rank <= 100 AND content IS NOT NULL AND content <> ''
GROUP BY product_id, CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END
