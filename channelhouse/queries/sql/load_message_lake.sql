-- The ids are one valid choice: any that are unique and positive will do.
WITH
-- uses: _lake
SELECT row_number() OVER () AS id, message_id, channel_name, message_date, message_text,
    has_image, image_path, scraped_at, raw_data
FROM records
