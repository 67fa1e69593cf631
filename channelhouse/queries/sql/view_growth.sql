WITH
-- uses: _counted
, scrapes AS (
    SELECT * FROM counted
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND scraped_at IS NOT NULL
        AND views IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY channel_name, message_id, scraped_at)
)
SELECT channel_name, message_id, scraped_at,
    lag(scraped_at) OVER post AS previous_scraped_at,
    views,
    views::BIGINT - lag(views) OVER post AS views_gained,
    views_gained / ((epoch_us(scraped_at) - epoch_us(previous_scraped_at)) / 3.6e9)
        AS views_per_hour
FROM scrapes
WINDOW post AS (PARTITION BY channel_name, message_id ORDER BY scraped_at)
QUALIFY previous_scraped_at IS NOT NULL
