-- The 100 most frequent review terms with their exact counts, ties by term.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
d AS (SELECT unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM r WHERE content IS NOT NULL),
c AS (SELECT term, count(*)::BIGINT AS count_estimate FROM d GROUP BY term)
SELECT term, count_estimate FROM c ORDER BY count_estimate DESC, term LIMIT 100
