-- Tags whose names collide after NFC, removing outer white space and lower-casing.
WITH t AS (
  SELECT tag_id, tag_name,
         lower(regexp_replace(nfc_normalize(tag_name), '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS norm_name
  FROM tags WHERE tag_name IS NOT NULL
)
SELECT norm_name, list(tag_id ORDER BY tag_id) AS tag_ids, list(tag_name ORDER BY tag_id) AS names
FROM t GROUP BY norm_name HAVING count(DISTINCT tag_id) >= 2
