WITH
-- uses: _photos
SELECT channel_name, message_id,
    photo IS NOT NULL AS is_stored,
    CASE WHEN photo IS NOT NULL THEN photo_path END AS image_path,
    octet_length(photo) AS size_bytes,
    sha256(photo) AS sha256
FROM photos
