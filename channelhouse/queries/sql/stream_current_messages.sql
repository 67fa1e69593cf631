WITH
-- uses: _posts
SELECT channel_name, message_id, message_date, message_text, has_image, views, forwards, scraped_at
FROM posts
