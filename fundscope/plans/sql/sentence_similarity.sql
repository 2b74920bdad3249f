-- Cosine similarity of sentence pairs sharing a term, within groups of more than three sentences.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
l AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS FIRST, review_id DESC) AS rank
  FROM r
),
st AS (
  SELECT product_id, CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END AS sentiment,
         string_agg(content, ' ' ORDER BY rank) AS text
  FROM l WHERE rank <= 100 AND content IS NOT NULL AND content <> ''
  GROUP BY product_id, CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END
),
marked AS (
  SELECT product_id, sentiment,
         regexp_replace(
           regexp_replace(text, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
           '([.!?])[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '\1' || chr(10), 'g') AS text
  FROM st
),
pieces AS (
  SELECT product_id, sentiment, generate_subscripts(string_split(text, chr(10)), 1) AS i,
         unnest(string_split(text, chr(10))) AS piece
  FROM marked
),
kept AS (
  SELECT product_id, sentiment, i,
         regexp_replace(piece, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sentence
  FROM pieces
),
s AS (
  SELECT product_id, sentiment, (row_number() OVER (PARTITION BY product_id, sentiment ORDER BY i) - 1)::INTEGER AS pos, sentence
  FROM kept WHERE length(sentence) > 5
),
sizes AS (SELECT product_id, sentiment, count(*) AS n FROM s GROUP BY product_id, sentiment HAVING count(*) > 3),
tok AS (
  SELECT s.product_id, s.sentiment, s.pos, unnest(regexp_extract_all(lower(s.sentence), '[\p{L}\p{N}_]{2,}')) AS term
  FROM s JOIN sizes ON s.product_id = sizes.product_id AND s.sentiment = sizes.sentiment
),
tf AS (SELECT product_id, sentiment, pos, term, count(*) AS tf FROM tok GROUP BY product_id, sentiment, pos, term),
df AS (SELECT product_id, sentiment, term, count(*) AS df FROM tf GROUP BY product_id, sentiment, term),
raw AS (
  SELECT tf.product_id, tf.sentiment, tf.pos, tf.term, tf.tf * (ln((1 + sizes.n) / (1 + df.df)) + 1) AS raw
  FROM tf
  JOIN df ON tf.product_id = df.product_id AND tf.sentiment = df.sentiment AND tf.term = df.term
  JOIN sizes ON tf.product_id = sizes.product_id AND tf.sentiment = sizes.sentiment
),
w AS (
  SELECT product_id, sentiment, pos, term,
         raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id, sentiment, pos)) AS w
  FROM raw
)
SELECT a.product_id, a.sentiment, a.pos AS src_pos, b.pos AS dst_pos, sum(a.w * b.w) AS sim
FROM w a JOIN w b ON a.product_id = b.product_id AND a.sentiment = b.sentiment AND a.term = b.term
GROUP BY a.product_id, a.sentiment, a.pos, b.pos
HAVING sum(a.w * b.w) > 0
