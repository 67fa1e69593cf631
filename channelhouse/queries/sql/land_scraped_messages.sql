WITH
-- uses: _fetched
, last_runs AS (
    SELECT *, timezone('UTC', run_at)::DATE AS scrape_date
    FROM fetched
    QUALIFY run_at = max(run_at) OVER (PARTITION BY channel_name, scrape_date)
)
SELECT scrape_date, channel_name, message_id,
    TRY_CAST(document ->> '$.date' AS TIMESTAMPTZ) AS message_date,
    document ->> '$.message' AS message_text,
    has_image,
    CASE WHEN has_image AND photo IS NOT NULL THEN photo_path END AS image_path,
    run_at AS scraped_at,
    payload AS raw
FROM last_runs
QUALIFY dense_rank() OVER (PARTITION BY channel_name, run_at ORDER BY message_id DESC) <= 500
    AND row_number() OVER (
        PARTITION BY channel_name, run_at, message_id ORDER BY photo IS NULL, payload DESC
    ) = 1
