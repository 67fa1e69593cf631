WITH
-- uses: _pictures
SELECT image_path,
    string_split(image_path, '/')[-2] AS channel_name,
    TRY_CAST(regexp_extract(image_path, '(^|/)([0-9]+)\.jpg$', 2) AS BIGINT) AS message_id,
    octet_length(content) AS size_bytes,
    width IS NOT NULL AS is_readable,
    width, height
FROM image_files LEFT JOIN pictures USING (image_path)
WHERE ends_with(image_path, '.jpg')
