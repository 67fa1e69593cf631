SELECT min(id) AS id, channel_name, message_id, scraped_at, count(*) AS copies
FROM raw_messages
GROUP BY message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at,
    raw_data
