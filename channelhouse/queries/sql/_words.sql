-- uses: _posts
, words AS (
    SELECT id, channel_name, channel_type, message_date, post_day, views,
        unnest(regexp_extract_all(lower(message_text), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM posts
)
