-- uses: _posts
, categorized AS (
    SELECT posts.*, CASE
        WHEN has_image IS NOT TRUE THEN 'no_image'
        WHEN classes IS NULL THEN 'unscored'
        WHEN list_contains(classes, 'person') THEN 'promotional'
        WHEN boxes > 0 THEN 'product_display'
        ELSE 'unclear'
    END AS image_category
    FROM posts LEFT JOIN (
        SELECT channel_name, message_id, list(detected_class) AS classes,
            count(*) FILTER (detected_class <> 'none') AS boxes
        FROM image_detections
        GROUP BY ALL
    ) USING (channel_name, message_id)
)
