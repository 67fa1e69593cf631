WITH seen AS (
    SELECT channel_name, message_id, timezone('UTC', scraped_at)::DATE AS day
    FROM raw_messages
    WHERE message_id IS NOT NULL AND scraped_at IS NOT NULL
), scrapes AS (
    SELECT channel_name, day, min(message_id) AS low, max(message_id) AS high FROM seen GROUP BY ALL
), posts AS (
    SELECT channel_name, message_id, max(day) AS last_seen FROM seen GROUP BY ALL
)
SELECT channel_name, message_id, last_seen, min(day) AS missing_since
FROM posts JOIN scrapes USING (channel_name)
WHERE day > last_seen AND low < message_id AND message_id < high
GROUP BY ALL
