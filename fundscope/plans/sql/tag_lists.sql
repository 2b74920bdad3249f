-- Sorted tag names of every active funding, NULL first, [] when untagged.
WITH l AS (
  SELECT ft.funding_id, t.tag_name FROM funding_tags ft JOIN tags t ON ft.tag_id = t.tag_id
)
SELECT f.funding_id,
       coalesce(list_sort(list(l.tag_name) FILTER (WHERE l.funding_id IS NOT NULL), 'ASC', 'NULLS FIRST'), []) AS tag_list
FROM (SELECT DISTINCT funding_id FROM fundings WHERE status = '진행중') f
LEFT JOIN l ON f.funding_id = l.funding_id
GROUP BY f.funding_id
