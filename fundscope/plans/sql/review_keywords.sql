-- The ten most characteristic terms of each product's reviews by TF-IDF across products, ties by term.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
n AS (SELECT count(DISTINCT product_id) AS n FROM r),
d AS (SELECT product_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM r WHERE content IS NOT NULL),
tf AS (SELECT product_id, term, count(*) AS tf FROM d GROUP BY product_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (
  SELECT tf.product_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw
  FROM tf JOIN df ON tf.term = df.term, n
),
w AS (SELECT product_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id)) AS weight FROM raw)
SELECT product_id, rank, term, weight FROM (
  SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 9) DESC, term))::INTEGER AS rank,
         term, weight FROM w
) WHERE rank <= 10
