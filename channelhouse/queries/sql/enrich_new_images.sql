WITH
-- uses: _boxes
SELECT image_path,
    count(*) AS rows_added,
    arg_max(image_category, box_index) AS image_category,
    max(confidence_score) AS best_confidence
FROM boxes ANTI JOIN image_detections USING (image_path)
GROUP BY image_path
