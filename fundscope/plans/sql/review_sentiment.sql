-- Sentiment by star rating and whether the content is usable.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT review_id, product_id, CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END AS sentiment,
       coalesce(content <> '', false) AS usable
FROM r
