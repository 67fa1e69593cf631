WITH
-- uses: _counted
, observations AS (
    SELECT *, (epoch_us(scraped_at) - epoch_us(message_date)) / 3.6e9 AS hours
    FROM counted
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND views IS NOT NULL AND hours > 0
    QUALIFY id = max(id) OVER (PARTITION BY channel_name, message_id, hours)
), brackets AS (
    SELECT channel_name, message_id,
        coalesce(arg_max(views, hours) FILTER (hours < 168), 0) AS views_before,
        coalesce(max(hours) FILTER (hours < 168), 0) AS hours_before,
        arg_min(views, hours) FILTER (hours >= 168) AS views_after,
        min(hours) FILTER (hours >= 168) AS hours_after
    FROM observations
    GROUP BY ALL
)
SELECT channel_name, message_id, views_before, views_after,
    views_before
        + (views_after::BIGINT - views_before) * (168 - hours_before) / (hours_after - hours_before)
        AS week_views
FROM brackets
WHERE views_after IS NOT NULL
