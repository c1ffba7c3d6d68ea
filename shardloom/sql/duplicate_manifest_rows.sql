SELECT image_id, label, path, label_index, timezone('UTC', added_at) AS added_at, count(*) AS copies
FROM manifest
GROUP BY image_id, label, path, label_index, source, confidence, labelled_at, added_at
HAVING count(*) >= 2
