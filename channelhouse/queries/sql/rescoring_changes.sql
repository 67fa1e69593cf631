WITH scorings AS (
    SELECT image_path, created_at,
        list_sort(list_distinct(list(nullif(detected_class, 'none')))) AS classes,
        CASE bool_or(nullif(detected_class, 'none') = 'person')
            WHEN true THEN 'promotional' WHEN false THEN 'product_display' ELSE 'unclear'
        END AS category
    FROM image_detections
    WHERE image_path IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), images AS (
    SELECT image_path, count(*) AS scorings,
        arg_min(category, created_at) AS first_category,
        arg_max(category, created_at) AS last_category,
        arg_min(classes, created_at) AS earliest,
        arg_max(classes, created_at) AS latest
    FROM scorings
    GROUP BY image_path
)
SELECT image_path, scorings, first_category, last_category,
    (len(latest) - len(list_intersect(earliest, latest)))::INTEGER AS classes_added,
    (len(earliest) - len(list_intersect(earliest, latest)))::INTEGER AS classes_dropped
FROM images
WHERE earliest <> latest
