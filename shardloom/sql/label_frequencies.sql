WITH used AS (
    SELECT label_index, count(*) AS rows, count(DISTINCT path) AS images FROM manifest GROUP BY label_index
),
total AS (SELECT count(*) AS n FROM manifest)
SELECT coalesce(u.label_index, c.label_index) AS label_index,
       c.label,
       CAST(coalesce(u.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(u.images, 0) AS BIGINT) AS images,
       CAST(coalesce(u.rows, 0) AS DOUBLE) / total.n AS share
FROM used u FULL OUTER JOIN class_labels c ON u.label_index = c.label_index, total
