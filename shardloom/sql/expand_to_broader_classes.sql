WITH RECURSIVE above AS (
  SELECT label_index, label_index AS broader, parent_code, 0 AS steps
  FROM class_labels
  UNION
  SELECT a.label_index, c.label_index, c.parent_code, a.steps + 1
  FROM above a JOIN class_labels c ON c.class_code = a.parent_code
  WHERE a.steps < (SELECT count(*) FROM class_labels)
), nearest AS (
  SELECT label_index, broader, min(steps) AS steps FROM above GROUP BY ALL
)
SELECT m.path, n.broader AS label_index, c.label, min(n.steps) AS steps
FROM (SELECT DISTINCT path, label_index FROM manifest WHERE path IS NOT NULL) m
JOIN nearest n ON n.label_index = m.label_index
JOIN class_labels c ON c.label_index = n.broader
GROUP BY ALL
