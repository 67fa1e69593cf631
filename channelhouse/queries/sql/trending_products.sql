WITH
-- uses: _mentions
, weekly AS (
    SELECT product_name, date_trunc('week', post_day)::DATE AS week_start,
        count(*) AS posts, count(DISTINCT channel_name) AS channels
    FROM mentions
    WHERE post_day IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.posts), 0) / 4 FROM weekly earlier
        WHERE earlier.product_name = weekly.product_name
            AND weekly.week_start - earlier.week_start BETWEEN 7 AND 28
    ) AS baseline_posts
    FROM weekly
)
SELECT * FROM compared WHERE posts >= 5 AND posts >= 3 * baseline_posts
