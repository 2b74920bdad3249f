-- Sentences of each product's positive and negative review text, numbered among the kept pieces.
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
)
SELECT product_id, sentiment, (row_number() OVER (PARTITION BY product_id, sentiment ORDER BY i) - 1)::INTEGER AS pos, sentence
FROM kept WHERE length(sentence) > 5
