-- The mean is rounded in integers, as DuckDB averages decimals in floating point.
SELECT detected_class,
    count(*) AS detection_count,
    (
        (sum((confidence_score * 1e12)::BIGINT) + 500000000 * count(confidence_score))
        // (1000000000 * count(confidence_score))
    ) / 1000 AS avg_confidence
FROM image_detections
WHERE detected_class <> 'none'
GROUP BY detected_class
ORDER BY detection_count DESC, detected_class
LIMIT 10
