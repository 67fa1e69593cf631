-- Every raw row with an id, once for each saved search that it matches.
matches AS (
    SELECT *
    FROM raw_messages
    JOIN saved_searches ON lower(message_text) LIKE '%' || lower(term) || '%' ESCAPE '\'
    WHERE message_id IS NOT NULL
)
