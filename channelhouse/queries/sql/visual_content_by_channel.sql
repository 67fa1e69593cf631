WITH
-- uses: _categorized
SELECT channel_name,
    count(*) AS posts,
    count(*) FILTER (has_image) AS photo_posts,
    photo_posts / count(*) AS photo_share,
    count(*) FILTER (image_category = 'promotional') AS promotional_posts,
    count(*) FILTER (image_category = 'product_display') AS product_display_posts,
    count(*) FILTER (image_category = 'unclear') AS unclear_posts,
    count(*) FILTER (image_category = 'unscored') AS unscored_posts
FROM categorized
GROUP BY channel_name
