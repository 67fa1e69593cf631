WITH
-- uses: _categorized
SELECT channel_type, image_category,
    count(*) AS posts,
    avg(views) AS avg_views,
    median(views::DOUBLE) AS median_views,
    avg(forwards) AS avg_forwards
FROM categorized
GROUP BY ALL
