SELECT label, path, label_index,
       CASE WHEN path IS NULL THEN NULL
            WHEN u < 0.1 THEN 'test'
            WHEN u < 0.2 THEN 'valid'
            ELSE 'train' END AS split
FROM (
    SELECT *, CAST(CAST('0x' || substr(md5('split:42:' || path), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
    FROM manifest
)
