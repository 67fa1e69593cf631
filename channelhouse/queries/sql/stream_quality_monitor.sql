WITH judged AS (
    SELECT timezone('UTC', scraped_at)::DATE AS scrape_day,
        message_id IS NULL AS no_id,
        channel_name IS NULL AS no_channel,
        message_date IS NULL AS no_date,
        NOT no_channel AND channel_name NOT IN (SELECT channel_name FROM tracked_channels)
            AS unlisted,
        message_date > scraped_at AS in_future
    FROM raw_messages
)
SELECT scrape_day,
    count(*) AS n_rows,
    count(*) FILTER (no_id) AS null_ids,
    count(*) FILTER (no_channel) AS null_channels,
    count(*) FILTER (no_date) AS null_dates,
    count(*) FILTER (unlisted) AS unlisted_rows,
    count(*) FILTER (in_future) AS future_rows,
    count(*) FILTER (no_id OR no_channel OR no_date OR unlisted OR in_future) AS bad_rows
FROM judged
GROUP BY scrape_day
