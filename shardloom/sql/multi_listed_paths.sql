SELECT path, count(*) AS rows, count(DISTINCT label_index) AS labels, count(DISTINCT image_id) AS image_ids
FROM manifest
WHERE path IS NOT NULL
GROUP BY path
HAVING count(*) >= 2
