SELECT md5(content) AS content_md5, count(*) AS files, CAST(max(length) AS BIGINT) AS bytes,
       min(path) AS first_path, max(path) AS last_path
FROM image_files
GROUP BY md5(content)
HAVING count(*) >= 2
