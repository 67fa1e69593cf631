-- raw_id is one valid choice: that of any matching row will do.
WITH
-- uses: _matches
SELECT search_id, channel_name, message_id, min(id) AS raw_id
FROM matches
WHERE channel_name IS NOT NULL
GROUP BY ALL
