WITH docs AS (
    SELECT doc_id, text, '{"doc_id":' || CAST(doc_id AS VARCHAR) || '}' AS record
    FROM documents
    WHERE text IS NOT NULL
),
numbered AS (
    SELECT *, record || '#' || CAST(row_number() OVER (PARTITION BY record) AS VARCHAR) AS row_id FROM docs
),
hashed AS (SELECT *, md5('key:42:' || row_id) AS h FROM numbered)
SELECT doc_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS sample_key,
       CAST(strlen(text) AS BIGINT) AS payload_bytes,
       md5(text) AS payload_md5
FROM hashed
