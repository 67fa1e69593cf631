SELECT m.id AS raw_id, d.id AS detection_id, m.channel_name, m.message_id, detected_class,
    (epoch_us(created_at) - epoch_us(scraped_at)) // 1000000 AS delay_seconds
FROM raw_messages m JOIN image_detections d USING (image_path)
WHERE created_at BETWEEN scraped_at AND scraped_at + INTERVAL 24 HOUR
