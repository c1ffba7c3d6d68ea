SELECT m.image_id, m.label, m.path, m.label_index,
       CASE WHEN m.path IS NULL THEN 'null_path'
            WHEN m.label_index IS NULL THEN 'null_label_index'
            WHEN c.label_index IS NULL THEN 'unknown_label_index'
            WHEN m.label IS NULL OR m.label <> c.label THEN 'label_mismatch' END AS reason
FROM manifest m LEFT JOIN class_labels c ON m.label_index = c.label_index
