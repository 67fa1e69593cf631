WITH
-- uses: _posts
SELECT channel_name, message_id, message_date, views,
    median(views::DOUBLE) OVER recent AS baseline_views,
    views / baseline_views AS view_ratio
FROM posts
WHERE message_date IS NOT NULL AND views IS NOT NULL
WINDOW recent AS (
    PARTITION BY channel_name ORDER BY message_date, message_id
    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 10 AND baseline_views > 0 AND views > 5 * baseline_views
