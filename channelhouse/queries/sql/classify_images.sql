WITH latest AS (
    SELECT *, nullif(detected_class, 'none') AS box
    FROM image_detections
    WHERE image_path IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY image_path ORDER BY created_at DESC NULLS LAST) = 1
)
SELECT image_path,
    count(box) AS box_count,
    CASE bool_or(box = 'person')
        WHEN true THEN 'promotional' WHEN false THEN 'product_display' ELSE 'unclear'
    END AS image_category,
    first(box ORDER BY box IS NULL, confidence_score DESC NULLS LAST, id) AS top_class
FROM latest
GROUP BY image_path
