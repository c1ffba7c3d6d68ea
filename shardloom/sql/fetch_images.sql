SELECT m.label, m.path, m.label_index,
       CAST(octet_length(f.content) AS BIGINT) AS byte_length,
       md5(f.content) AS content_md5,
       CASE WHEN f.path IS NULL THEN 'IMAGE_READ_EXCEPTION' END AS error_code
FROM manifest m LEFT JOIN image_files f ON m.path = f.path
