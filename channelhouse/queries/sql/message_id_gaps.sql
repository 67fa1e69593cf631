WITH steps AS (
    SELECT channel_name, message_id,
        lag(message_id) OVER (PARTITION BY channel_name ORDER BY message_id) AS previous_id
    FROM raw_messages
    WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
)
SELECT channel_name,
    previous_id + 1 AS gap_start,
    message_id - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_ids
FROM steps
WHERE message_id::HUGEINT - previous_id > 1
