WITH images AS (
    SELECT modified_at,
        count(id) AS detection_rows,
        max(created_at) AS last_scored,
        (epoch_us(min(created_at)) - epoch_us(modified_at)) / 3600e6 AS hours
    FROM image_files LEFT JOIN image_detections USING (image_path)
    WHERE ends_with(image_path, '.jpg')
    GROUP BY image_path, modified_at
)
SELECT timezone('UTC', modified_at)::DATE AS stored_day,
    count(*) AS images,
    count(*) FILTER (detection_rows = 0) AS unscored_images,
    count(*) FILTER (last_scored < modified_at) AS stale_images,
    avg(hours) FILTER (hours >= 0) AS avg_lag_hours,
    max(hours) FILTER (hours >= 0) AS max_lag_hours
FROM images
GROUP BY stored_day
