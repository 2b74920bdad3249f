-- Occurrences of every term in every funding's name and description prefix.
WITH d AS (
  SELECT funding_id, unnest(regexp_extract_all(lower(coalesce(funding_name, '') || ' ' || coalesce(substring(funding_desc, 1, 4000), '')), '[\p{L}\p{N}_]{2,}')) AS term
  FROM fundings
)
SELECT funding_id, term, count(*)::BIGINT AS tf FROM d GROUP BY funding_id, term
