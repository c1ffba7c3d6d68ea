WITH records AS (
    SELECT label, path, label_index,
           '{' || concat_ws(',',
               CASE WHEN label IS NOT NULL THEN '"label":' || CAST(to_json(label) AS VARCHAR) END,
               CASE WHEN path IS NOT NULL THEN '"path":' || CAST(to_json(path) AS VARCHAR) END,
               CASE WHEN label_index IS NOT NULL THEN '"label_index":' || CAST(label_index AS VARCHAR) END
           ) || '}' AS record
    FROM manifest
),
numbered AS (
    SELECT *, record || '#' || CAST(row_number() OVER (PARTITION BY record) AS VARCHAR) AS row_id FROM records
),
hashed AS (SELECT *, md5('key:42:' || row_id) AS h FROM numbered)
SELECT label, path, label_index,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS sample_key
FROM hashed
