-- The scored images on whose category all verdicts agree, with their best person score.
judged AS (
    SELECT image_path, label = 'promotional' AS is_promotional,
        max(confidence_score) FILTER (detected_class = 'person') AS score
    FROM image_detections JOIN (
        SELECT image_path, min(judged_category) AS label
        FROM image_labels
        GROUP BY ALL
        HAVING count(DISTINCT judged_category) = 1
    ) USING (image_path)
    GROUP BY ALL
)
