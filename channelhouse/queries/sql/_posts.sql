-- uses: _counted
, posts AS (
    SELECT counted.*,
        timezone('UTC', message_date)::DATE AS post_day,
        coalesce(channel_type, 'Other') AS channel_type
    FROM counted LEFT JOIN tracked_channels USING (channel_name)
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, message_id ORDER BY scraped_at DESC NULLS LAST, id DESC
    ) = 1
)
