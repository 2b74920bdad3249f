-- The 500 most frequent terms over the texts of recommendable fundings, ties by term.
WITH c AS (
  SELECT f.funding_id, f.funding_name, f.funding_desc FROM fundings f
  WHERE f.status = '진행중' AND f.store_id IN (SELECT store_id FROM stores)
),
d AS (
  SELECT funding_id, unnest(regexp_extract_all(lower(coalesce(funding_name, '') || ' ' || coalesce(substring(funding_desc, 1, 4000), '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM c
),
tf AS (SELECT funding_id, term, count(*) AS tf FROM d GROUP BY funding_id, term),
tot AS (SELECT term, sum(tf)::BIGINT AS total_count, count(*)::BIGINT AS doc_count FROM tf GROUP BY term)
SELECT term, rank, total_count, doc_count FROM (
  SELECT term, (row_number() OVER (ORDER BY total_count DESC, term))::INTEGER AS rank, total_count, doc_count FROM tot
) WHERE rank <= 500
