SELECT count(*) AS total_messages,
    count(*) FILTER (has_image) AS total_with_images,
    (SELECT count(*) FROM image_detections WHERE detected_class <> 'none') AS total_detections,
    count(DISTINCT channel_name) AS total_channels
FROM raw_messages
WHERE message_id IS NOT NULL
