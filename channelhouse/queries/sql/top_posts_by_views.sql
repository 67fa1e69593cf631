WITH
-- uses: _posts
SELECT channel_name,
    (row_number() OVER (PARTITION BY channel_name ORDER BY views DESC, message_id DESC))::INTEGER
        AS place,
    message_id, message_date, message_text, views, forwards,
    views / nullif(sum(views) OVER (PARTITION BY channel_name), 0) AS view_share
FROM posts
WHERE views IS NOT NULL
QUALIFY place <= 10
