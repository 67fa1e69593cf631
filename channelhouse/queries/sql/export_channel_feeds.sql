WITH
-- uses: _staged
SELECT channel_name,
    (row_number() OVER (
        PARTITION BY channel_name
        ORDER BY message_date DESC NULLS FIRST, message_id, message_text, has_image, views, forwards
    ))::INTEGER AS place,
    message_id, message_date, views,
    to_json({
        message_id: message_id,
        channel_name: channel_name,
        message_date: replace(
            strftime(timezone('UTC', message_date), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''
        ),
        message_text: message_text,
        has_image: has_image,
        views: views,
        forwards: forwards
    })::VARCHAR AS body
FROM staged
WHERE channel_name IS NOT NULL
QUALIFY place <= 20
