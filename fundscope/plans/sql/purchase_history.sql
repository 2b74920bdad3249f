-- Per user, funding and tag name: summed quantity over distinct orders joined to every tag link.
WITH p AS (SELECT DISTINCT ON (order_id) * FROM purchases)
SELECT p.user_id, p.funding_id, any_value(f.funding_name) AS funding_name,
       any_value(substring(f.funding_desc, 1, 4000)) AS funding_desc, t.tag_name, sum(p.qty)::BIGINT AS qty
FROM p
JOIN fundings f ON p.funding_id = f.funding_id
JOIN funding_tags ft ON f.funding_id = ft.funding_id
JOIN tags t ON ft.tag_id = t.tag_id
GROUP BY p.user_id, p.funding_id, t.tag_name
