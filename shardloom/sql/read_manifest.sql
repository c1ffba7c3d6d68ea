SELECT image_id, label, path, label_index, source, confidence,
       timezone('UTC', labelled_at) AS labelled_at, timezone('UTC', added_at) AS added_at
FROM manifest
