-- The ids are one valid choice: any that are unique and above the earlier ones will do.
WITH
-- uses: _lake
SELECT (SELECT coalesce(max(id), 0) FROM raw_messages) + row_number() OVER () AS id,
    message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at
FROM records ANTI JOIN raw_messages USING (channel_name, message_id)
QUALIFY channel_name IS NULL OR message_id IS NULL OR row_number() OVER (
    PARTITION BY channel_name, message_id ORDER BY scraped_at NULLS LAST, file_path, position
) = 1
