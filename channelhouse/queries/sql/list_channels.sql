WITH
-- uses: _star
SELECT channel_name, channel_type, total_posts, total_images, first_post_date, last_post_date
FROM dim_channels
ORDER BY total_posts DESC, channel_name NULLS LAST
