-- Link counts per active funding and exact non-NULL tag name.
SELECT ft.funding_id, t.tag_name, count(*)::BIGINT AS n
FROM funding_tags ft
JOIN tags t ON ft.tag_id = t.tag_id
WHERE ft.funding_id IN (SELECT funding_id FROM fundings WHERE status = '진행중') AND t.tag_name IS NOT NULL
GROUP BY ft.funding_id, t.tag_name
