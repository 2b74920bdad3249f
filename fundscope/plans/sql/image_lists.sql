-- Image urls per funding as {imageUrl} structs, sorted with NULL first, repeats kept.
SELECT funding_id, list({'imageUrl': image_url} ORDER BY image_url ASC NULLS FIRST) AS images
FROM funding_images WHERE funding_id IS NOT NULL GROUP BY funding_id
