WITH pairs AS (
    SELECT label, label_index, count(*) AS n
    FROM manifest
    WHERE label IS NOT NULL AND label_index IS NOT NULL
    GROUP BY label, label_index
)
SELECT label,
       list_sort(list(label_index)) AS indexes,
       CAST(sum(n) AS BIGINT) AS rows,
       first(label_index ORDER BY n DESC, label_index ASC) AS top_index
FROM pairs
GROUP BY label
HAVING count(*) >= 2
