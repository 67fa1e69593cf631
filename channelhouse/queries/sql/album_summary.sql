WITH
-- uses: _posts
, grouped AS (
    SELECT channel_name, TRY_CAST(payload ->> '$.grouped_id' AS BIGINT) AS album,
        count(album) OVER (PARTITION BY channel_name, album) AS size
    FROM posts
)
SELECT channel_name,
    count(*) AS posts,
    count(DISTINCT album) AS albums,
    count(album) AS album_posts,
    nullif(max(size), 0) AS largest_album,
    count(*) FILTER (album IS NULL) + count(DISTINCT album) AS announcements
FROM grouped
GROUP BY channel_name
