SELECT message_id, channel_name, message_date, message_text
FROM raw_messages
WHERE message_id IS NOT NULL AND message_text ILIKE '%cream%'
ORDER BY message_date DESC NULLS FIRST, channel_name, message_id, message_text
LIMIT 50
