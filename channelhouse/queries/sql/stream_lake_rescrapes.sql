WITH
-- uses: _fetched
SELECT channel_name, run_at AS scraped_at, message_id,
    TRY_CAST(document ->> '$.date' AS TIMESTAMPTZ) AS message_date,
    document ->> '$.message' AS message_text,
    TRY_CAST(regexp_extract(document ->> '$.views', '^[+-]?[0-9]+$') AS INTEGER) AS views
FROM fetched
QUALIFY dense_rank() OVER (PARTITION BY channel_name, run_at ORDER BY message_id DESC) <= 500
    AND row_number() OVER (
        PARTITION BY channel_name, run_at, message_id ORDER BY photo IS NULL, payload DESC
    ) = 1
