WITH
-- uses: _boxes
SELECT image_path, box_index,
    TRY_CAST(regexp_extract(image_path, '(^|/)([0-9]+)\.jpg$', 2) AS BIGINT) AS message_id,
    string_split(image_path, '/')[-2] AS channel_name,
    detected_class, confidence_score, image_category
FROM boxes
