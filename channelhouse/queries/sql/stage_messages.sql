WITH
-- uses: _staged
SELECT message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at,
    message_day, message_hour, text_length, views, forwards
FROM staged
