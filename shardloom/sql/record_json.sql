SELECT label, path, label_index,
       '{' || concat_ws(',',
           CASE WHEN label IS NOT NULL THEN '"label":' || CAST(to_json(label) AS VARCHAR) END,
           CASE WHEN path IS NOT NULL THEN '"path":' || CAST(to_json(path) AS VARCHAR) END,
           CASE WHEN label_index IS NOT NULL THEN '"label_index":' || CAST(label_index AS VARCHAR) END
       ) || '}' AS record
FROM manifest
