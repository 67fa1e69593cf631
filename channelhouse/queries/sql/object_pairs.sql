WITH classes AS (
    SELECT image_path, detected_class, count(*) OVER (PARTITION BY detected_class) AS images
    FROM image_detections
    WHERE image_path IS NOT NULL AND detected_class <> 'none'
    GROUP BY image_path, detected_class
)
SELECT a.detected_class AS class_a, b.detected_class AS class_b,
    count(*) AS images, a.images AS images_a, b.images AS images_b,
    count(*) * (SELECT count(DISTINCT image_path) FROM classes) / (a.images * b.images) AS lift
FROM classes a JOIN classes b ON a.image_path = b.image_path AND a.detected_class < b.detected_class
GROUP BY a.detected_class, b.detected_class, a.images, b.images
