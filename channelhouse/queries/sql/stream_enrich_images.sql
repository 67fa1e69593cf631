WITH
-- uses: _boxes
SELECT image_path, detected_class, count(*) AS n_rows, max(confidence_score) AS best_confidence
FROM boxes
GROUP BY ALL
