WITH
-- uses: _posts
, dated AS (
    SELECT *, post_day AS activity_day FROM posts
    WHERE message_date <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
), days AS (
    SELECT channel_name,
        unnest(generate_series(min(post_day), max(post_day), INTERVAL 1 DAY))::DATE AS activity_day
    FROM dated
    GROUP BY channel_name
)
SELECT channel_name, activity_day,
    count(id) AS posts,
    count(*) FILTER (has_image) AS photo_posts,
    coalesce(sum(views), 0)::BIGINT AS total_views,
    (sum(count(id)) OVER (series ROWS 6 PRECEDING))::BIGINT AS posts_7d,
    (sum(count(id)) OVER series)::BIGINT AS posts_to_date
FROM days LEFT JOIN dated USING (channel_name, activity_day)
GROUP BY channel_name, activity_day
WINDOW series AS (PARTITION BY channel_name ORDER BY activity_day)
