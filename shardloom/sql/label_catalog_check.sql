WITH pairs AS (
    SELECT label, label_index, count(*) AS rows FROM manifest GROUP BY label, label_index
)
SELECT p.label, p.label_index, p.rows, c.label AS catalog_label,
       CASE WHEN p.label = c.label THEN 'ok'
            WHEN lower(trim(p.label)) = lower(trim(c.label)) THEN 'case_or_space'
            WHEN c.label IS NULL THEN 'unknown_index'
            ELSE 'mismatch' END AS status
FROM pairs p LEFT JOIN class_labels c ON p.label_index = c.label_index
