WITH
-- uses: _posts
SELECT CASE grouping(channel_type, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'type' ELSE 'all'
    END AS grain,
    channel_type, year, month,
    count(*) AS posts,
    count(DISTINCT channel_name) AS channels,
    count(*) FILTER (has_image) AS photo_posts,
    coalesce(sum(views), 0)::BIGINT AS total_views,
    coalesce(sum(forwards), 0)::BIGINT AS total_forwards
FROM (SELECT *, year(post_day)::INTEGER AS year, month(post_day)::INTEGER AS month FROM posts)
GROUP BY ROLLUP (channel_type, year, month)
HAVING count(*) > 0
