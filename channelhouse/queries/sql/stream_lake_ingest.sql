WITH
-- uses: _lake
SELECT file_path, message_id, channel_name, message_date, message_text, has_image, image_path,
    scraped_at, raw_data
FROM records
