SELECT message_id, channel_name, message_date
FROM raw_messages
WHERE message_id IS NOT NULL AND message_date > TIMESTAMPTZ '2025-04-01 00:00:00+00'
