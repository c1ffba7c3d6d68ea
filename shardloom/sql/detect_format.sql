SELECT path,
       CASE WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
            WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
            WHEN starts_with(hex(content), '474946383761') OR starts_with(hex(content), '474946383961') THEN 'gif'
            WHEN starts_with(hex(content), '424D') THEN 'bmp'
            WHEN starts_with(hex(content), '49492A00') OR starts_with(hex(content), '4D4D002A') THEN 'tiff'
       END AS format
FROM image_files
