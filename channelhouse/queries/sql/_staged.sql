-- uses: _counted
, staged AS (
    SELECT *,
        date_trunc('day', timezone('UTC', message_date)) AS message_day,
        hour(timezone('UTC', message_date))::INTEGER AS message_hour,
        length(message_text)::INTEGER AS text_length
    FROM counted
    WHERE message_id IS NOT NULL
)
