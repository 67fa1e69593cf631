WITH
-- uses: _matches
SELECT search_id,
    (row_number() OVER (
        PARTITION BY search_id
        ORDER BY message_date DESC NULLS FIRST, channel_name, message_id, message_text
    ))::INTEGER AS place,
    message_id, channel_name, message_date, message_text,
    count(*) OVER (PARTITION BY search_id) AS total_matches
FROM matches
QUALIFY place <= 50
