-- Distinct non-NULL tag names on active fundings with the number of active fundings carrying each.
SELECT t.tag_name, count(DISTINCT ft.funding_id)::BIGINT AS n_fundings
FROM funding_tags ft
JOIN tags t ON ft.tag_id = t.tag_id
WHERE ft.funding_id IN (SELECT funding_id FROM fundings WHERE status = '진행중') AND t.tag_name IS NOT NULL
GROUP BY t.tag_name
