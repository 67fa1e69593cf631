-- The .jpg files that are complete PGM pictures, with their pixels as hexadecimal text.
headed AS (
    SELECT image_path, hex(content) AS bytes,
        regexp_extract(
            hex(content), '^(50350A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A)', ['all', 'w', 'h']
        ) AS header
    FROM image_files
    WHERE ends_with(image_path, '.jpg')
), pictures AS (
    SELECT image_path,
        TRY_CAST(decode(unhex(header.w)) AS INTEGER) AS width,
        TRY_CAST(decode(unhex(header.h)) AS INTEGER) AS height,
        bytes[length(header.all) + 1:] AS pixels
    FROM headed
    WHERE length(pixels) = 2::BIGINT * width * height
)
