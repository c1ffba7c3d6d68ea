WITH rows AS (
    SELECT image_id, path,
           CASE WHEN u < 0.1 THEN 'test' WHEN u < 0.2 THEN 'valid' ELSE 'train' END AS split
    FROM (
        SELECT image_id, path,
               CAST(CAST('0x' || substr(md5('split:42:' || path), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
        FROM manifest
        WHERE path IS NOT NULL
    )
)
SELECT image_id, count(DISTINCT path) AS paths, list_sort(list(DISTINCT split)) AS splits, count(*) AS rows
FROM rows
GROUP BY image_id
HAVING count(DISTINCT split) >= 2
