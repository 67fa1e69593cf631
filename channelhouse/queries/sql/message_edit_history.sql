WITH scrapes AS (
    SELECT * FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL AND scraped_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY channel_name, message_id, scraped_at)
), starts AS (
    SELECT *, row_number() OVER post AS position,
        count(*) OVER (PARTITION BY channel_name, message_id) AS scrapes
    FROM scrapes
    WINDOW post AS (PARTITION BY channel_name, message_id ORDER BY scraped_at)
    QUALIFY position = 1 OR message_text IS DISTINCT FROM lag(message_text) OVER post
)
SELECT channel_name, message_id,
    (row_number() OVER post)::INTEGER AS version_number,
    message_text,
    scraped_at AS valid_from,
    lead(scraped_at) OVER post AS valid_to,
    coalesce(lead(position) OVER post, scrapes + 1) - position AS n_scrapes
FROM starts
WINDOW post AS (PARTITION BY channel_name, message_id ORDER BY scraped_at)
