WITH batched AS (
    SELECT id, channel_name, timezone('UTC', message_date)::DATE AS message_day,
        CASE WHEN scraped_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 2 ELSE 1 END AS batch
    FROM raw_messages
    WHERE message_id IS NOT NULL
), channels AS (
    SELECT channel_name, count(*) AS channel_posts,
        row_number() OVER (ORDER BY min(batch), channel_name) AS channel_key
    FROM batched
    WHERE channel_name IS NOT NULL
    GROUP BY channel_name
), days AS (
    SELECT message_day, row_number() OVER (ORDER BY min(batch), message_day) AS date_key
    FROM batched
    WHERE message_day IS NOT NULL
    GROUP BY message_day
)
SELECT id, channel_name, message_day, batch, channel_key, date_key, channel_posts
FROM batched LEFT JOIN channels USING (channel_name) LEFT JOIN days USING (message_day)
