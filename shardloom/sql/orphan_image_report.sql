SELECT f.path, f.length, timezone('UTC', f.modification_time) AS modification_time
FROM image_files f
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.path = f.path)
