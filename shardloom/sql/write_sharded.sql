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
keyed AS (
    SELECT label, path, label_index, md5('key:42:' || row_id) AS h FROM numbered
),
samples AS (
    SELECT k.label, k.path, k.label_index,
           substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS sample_key,
           CAST(octet_length(f.content) AS BIGINT) AS image_bytes,
           md5(f.content) AS image_md5
    FROM keyed k JOIN image_files f ON k.path = f.path
),
placed AS (
    SELECT *, CAST(CAST('0x' || substr(md5('shard:42:' || sample_key), 1, 8) AS BIGINT) % 7 AS INT) AS shard_index
    FROM samples
)
SELECT 'output-' || lpad(CAST(s.i AS VARCHAR), 5, '0') || '-of-00007.tar' AS shard,
       CAST(count(p.sample_key) AS BIGINT) AS samples,
       true AS closed
FROM range(7) AS s(i) LEFT JOIN placed p ON p.shard_index = s.i
GROUP BY s.i
