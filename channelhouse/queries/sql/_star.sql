-- uses: _staged
, dim_channels AS (
    SELECT row_number() OVER (ORDER BY channel_name NULLS LAST) AS channel_key,
        channel_name,
        coalesce(any_value(channel_type), 'Other') AS channel_type,
        min(message_date) AS first_post_date,
        max(message_date) AS last_post_date,
        count(*) AS total_posts,
        sum(has_image::INTEGER)::BIGINT AS total_images
    FROM staged LEFT JOIN tracked_channels USING (channel_name)
    GROUP BY channel_name
), dim_dates AS (
    SELECT row_number() OVER (ORDER BY message_day NULLS LAST) AS date_key, message_day AS full_date
    FROM staged
    GROUP BY message_day
), fct_messages AS (
    SELECT message_id, channel_key, date_key, channel_name, message_date, message_text,
        text_length, has_image, image_path, views, forwards, scraped_at
    FROM staged
    LEFT JOIN dim_channels USING (channel_name)
    LEFT JOIN dim_dates ON message_day = full_date
)
