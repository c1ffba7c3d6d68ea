WITH wanted AS (
    SELECT path, count(*) AS rows FROM manifest WHERE path IS NOT NULL GROUP BY path
),
missing AS (
    SELECT w.* FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM image_files f WHERE f.path = w.path)
),
normalised AS (
    SELECT path, rows,
           regexp_replace(regexp_replace(regexp_replace(path, '^\s+|\s+$', '', 'g'), '^\./', ''), '/{2,}', '/', 'g') AS norm
    FROM missing
)
SELECT n.path, n.rows,
       (SELECT CASE WHEN count(*) = 1 THEN min(f.path) END FROM image_files f WHERE f.path = n.norm) AS near_match
FROM normalised n
