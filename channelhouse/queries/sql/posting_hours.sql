WITH
-- uses: _posts
SELECT channel_type,
    dayofweek(local)::INTEGER AS day_of_week,
    hour(local)::INTEGER AS local_hour,
    dayofweek(local) IN (0, 6) AS is_weekend,
    count(*) AS posts,
    avg(views) AS avg_views
FROM (SELECT *, timezone('Africa/Addis_Ababa', message_date) AS local FROM posts)
WHERE message_date IS NOT NULL
GROUP BY ALL
