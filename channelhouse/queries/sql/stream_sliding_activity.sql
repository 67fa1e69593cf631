WITH
-- uses: _events
, windowed AS (
    SELECT channel_name, (floor(epoch(message_date) / 21600) - unnest(range(4))) * 21600 AS start
    FROM post_events
)
SELECT channel_name,
    to_timestamp(start) AS window_start,
    to_timestamp(start + 86400) AS window_end,
    count(*) AS posts
FROM windowed
GROUP BY ALL
