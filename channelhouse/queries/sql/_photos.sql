-- uses: _fetched
, scraped AS (
    SELECT * FROM fetched
    QUALIFY dense_rank() OVER (PARTITION BY channel_name, run_at ORDER BY message_id DESC) <= 500
), photos AS (
    SELECT * FROM scraped
    WHERE has_image
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, message_id ORDER BY photo IS NULL, run_at DESC, photo DESC
    ) = 1
)
