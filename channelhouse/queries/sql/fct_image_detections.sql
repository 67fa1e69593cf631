WITH
-- uses: _posts
SELECT d.id, d.channel_name, d.message_id, detected_class, confidence_score,
    CASE
        WHEN bool_or(detected_class = 'person') OVER so_far THEN 'promotional'
        WHEN bool_or(detected_class <> 'none') OVER so_far THEN 'product_display'
        ELSE 'unclear'
    END AS image_category,
    coalesce(t.channel_type, 'Other') AS channel_type,
    p.id IS NOT NULL AS has_post,
    p.message_date,
    p.views
FROM image_detections d
LEFT JOIN tracked_channels t ON t.channel_name = d.channel_name
LEFT JOIN posts p ON p.channel_name = d.channel_name AND p.message_id = d.message_id
WINDOW so_far AS (PARTITION BY d.image_path, d.created_at ORDER BY d.id)
