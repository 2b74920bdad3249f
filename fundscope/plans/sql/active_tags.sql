-- Tag names of active fundings, one row per link.
SELECT ft.funding_id, t.tag_name
FROM funding_tags ft
JOIN tags t ON ft.tag_id = t.tag_id
WHERE ft.funding_id IN (SELECT funding_id FROM fundings WHERE status = '진행중')
