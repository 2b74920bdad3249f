-- Unit-length TF-IDF vectors of the recommendable fundings over their own 500-term vocabulary.
WITH c AS (
  SELECT f.funding_id, f.funding_name, f.funding_desc FROM fundings f
  WHERE f.status = '진행중' AND f.store_id IN (SELECT store_id FROM stores)
),
n AS (SELECT count(*) AS n FROM c),
d AS (
  SELECT funding_id, unnest(regexp_extract_all(lower(coalesce(funding_name, '') || ' ' || coalesce(substring(funding_desc, 1, 4000), '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM c
),
tf AS (SELECT funding_id, term, count(*) AS tf FROM d GROUP BY funding_id, term),
vocab AS (
  SELECT term FROM (
    SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term) AS rank FROM tf GROUP BY term
  ) WHERE rank <= 500
),
kept AS (SELECT tf.* FROM tf WHERE term IN (SELECT term FROM vocab)),
df AS (SELECT term, count(*) AS df FROM kept GROUP BY term),
raw AS (
  SELECT k.funding_id, k.term, k.tf, k.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw
  FROM kept k JOIN df ON k.term = df.term, n
)
SELECT funding_id, term, tf::BIGINT AS tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY funding_id)) AS weight
FROM raw
