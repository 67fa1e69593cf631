WITH
-- uses: _events
, paused AS (
    SELECT *,
        epoch_us(message_date) - lag(epoch_us(message_date)) OVER channel > 1.8e9 AS starts_burst
    FROM post_events
    WINDOW channel AS (PARTITION BY channel_name ORDER BY message_date)
), numbered AS (
    SELECT *,
        count(*) FILTER (starts_burst) OVER (PARTITION BY channel_name ORDER BY message_date)
            AS burst
    FROM paused
)
SELECT channel_name,
    min(message_date) AS burst_start, max(message_date) AS burst_end, count(*) AS posts
FROM numbered
GROUP BY channel_name, burst
