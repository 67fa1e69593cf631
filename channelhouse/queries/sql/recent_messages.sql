WITH
-- uses: _staged
SELECT message_id, channel_name, message_date, message_text, has_image, views, forwards
FROM staged
ORDER BY message_date DESC NULLS FIRST, channel_name, message_id, message_text, has_image, views,
    forwards
LIMIT 10
