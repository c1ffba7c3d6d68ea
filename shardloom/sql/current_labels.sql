SELECT image_id, label_index, confidence, labelled_at, label, path, source
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY image_id, label_index
    ORDER BY labelled_at DESC NULLS LAST,
      CASE WHEN confidence IS NULL THEN 0 WHEN isnan(confidence) THEN 1 ELSE 2 END DESC,
      confidence DESC, label DESC NULLS LAST, path DESC NULLS LAST, source DESC NULLS LAST
  ) AS place
  FROM manifest
  WHERE label_index IS NOT NULL
)
WHERE place = 1 AND (confidence IS NULL OR confidence <> 0)
