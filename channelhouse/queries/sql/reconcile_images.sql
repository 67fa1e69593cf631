WITH claims AS (
    SELECT coalesce(
            image_path,
            CASE
                WHEN has_image THEN 'data/raw/images/' || channel_name || '/' || message_id || '.jpg'
            END
        ) AS image_path,
        count(*) AS claimed
    FROM raw_messages
    GROUP BY 1
), scorings AS (
    SELECT image_path, count(*) AS scored FROM image_detections GROUP BY 1
)
SELECT image_path,
    coalesce(claimed, 0) AS message_rows,
    content IS NOT NULL AS has_file,
    coalesce(scored, 0) AS detection_rows,
    CASE
        WHEN content IS NULL THEN 'missing_file'
        WHEN claimed IS NULL THEN 'stray_file'
        WHEN scored IS NULL THEN 'unscored'
        ELSE 'ok'
    END AS status
FROM claims FULL JOIN image_files USING (image_path) FULL JOIN scorings USING (image_path)
WHERE image_path IS NOT NULL
