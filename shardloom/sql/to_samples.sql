SELECT m.label, m.path, m.label_index,
       ['image', 'record'] AS member_names,
       CAST(octet_length(f.content) AS BIGINT) AS image_bytes,
       md5(f.content) AS image_md5,
       '{' || concat_ws(',',
           CASE WHEN m.label IS NOT NULL THEN '"label":' || CAST(to_json(m.label) AS VARCHAR) END,
           '"path":' || CAST(to_json(m.path) AS VARCHAR),
           CASE WHEN m.label_index IS NOT NULL THEN '"label_index":' || CAST(m.label_index AS VARCHAR) END
       ) || '}' AS record
FROM manifest m JOIN image_files f ON m.path = f.path
