WITH scrapes AS (
    SELECT channel_name, scraped_at, timezone('UTC', scraped_at)::DATE AS day,
        day - lag(day) OVER (PARTITION BY channel_name ORDER BY day) AS gap
    FROM raw_messages
    WHERE scraped_at IS NOT NULL
)
SELECT channel_name,
    count(DISTINCT day) AS scrape_days,
    max(scraped_at) AS last_scraped_at,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days,
    ((SELECT max(day) FROM scrapes) - max(day))::INTEGER AS days_behind
FROM tracked_channels LEFT JOIN scrapes USING (channel_name)
GROUP BY channel_name
