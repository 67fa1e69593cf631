WITH
-- uses: _judged
, counts AS (
    SELECT percent::INTEGER AS threshold_percent,
        (SELECT count(*) FROM judged WHERE is_promotional AND score >= percent / 100)
            AS true_positives,
        (SELECT count(*) FROM judged WHERE NOT is_promotional AND score >= percent / 100)
            AS false_positives,
        (SELECT count(*) FROM judged WHERE is_promotional) AS promotional
    FROM range(0, 100, 5) AS thresholds (percent)
)
SELECT threshold_percent, true_positives, false_positives,
    promotional - true_positives AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(promotional, 0) AS recall_rate
FROM counts
