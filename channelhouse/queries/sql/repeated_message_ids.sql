SELECT message_id AS unique_field,
    count(*) AS n_records,
    count(DISTINCT channel_name) AS n_channels,
    count(DISTINCT (channel_name, scraped_at)) AS n_scrapes
FROM raw_messages
WHERE message_id IS NOT NULL
GROUP BY message_id
HAVING count(*) > 1
