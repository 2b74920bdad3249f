-- Pairs of different tag names sharing fundings, with the number of fundings carrying both.
WITH l AS (
  SELECT DISTINCT ft.funding_id, t.tag_name
  FROM funding_tags ft JOIN tags t ON ft.tag_id = t.tag_id
  WHERE t.tag_name IS NOT NULL AND ft.funding_id IN (SELECT funding_id FROM fundings)
)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*)::BIGINT AS fundings
FROM l a JOIN l b ON a.funding_id = b.funding_id AND a.tag_name < b.tag_name
GROUP BY a.tag_name, b.tag_name
