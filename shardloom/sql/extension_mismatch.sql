WITH named AS (
    SELECT path,
           CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
                THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) END AS extension,
           CASE WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
                WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
                WHEN starts_with(hex(content), '474946383761') OR starts_with(hex(content), '474946383961') THEN 'gif'
                WHEN starts_with(hex(content), '424D') THEN 'bmp'
                WHEN starts_with(hex(content), '49492A00') OR starts_with(hex(content), '4D4D002A') THEN 'tiff'
           END AS format
    FROM image_files
),
expected AS (
    SELECT *, CASE extension WHEN 'jpg' THEN 'jpeg' WHEN 'jpeg' THEN 'jpeg' WHEN 'png' THEN 'png'
                             WHEN 'gif' THEN 'gif' WHEN 'bmp' THEN 'bmp' WHEN 'tif' THEN 'tiff'
                             WHEN 'tiff' THEN 'tiff' END AS promised
    FROM named
)
SELECT path, extension, format FROM expected
WHERE format IS NULL OR promised IS NULL OR format <> promised
