WITH
-- uses: _staged
SELECT message_id, channel_name, message_date, message_text, has_image, views, forwards
FROM staged
WHERE channel_name = 'vexumbra_pharma'
ORDER BY message_date DESC NULLS FIRST, message_id, message_text, has_image, views, forwards
LIMIT 20
