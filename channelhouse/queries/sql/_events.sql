-- Each post once per date that it was seen with.
post_events AS (
    SELECT DISTINCT channel_name, message_id, message_date
    FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND message_date IS NOT NULL
)
