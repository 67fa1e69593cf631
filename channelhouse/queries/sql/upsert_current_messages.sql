WITH
-- uses: _lake
, versions AS (
    SELECT *, true AS is_stored FROM raw_messages
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM records
)
SELECT channel_name, message_id, message_date, message_text,
    TRY_CAST(regexp_extract(TRY_CAST(raw_data AS JSON) ->> '$.views', '^[+-]?[0-9]+$') AS INTEGER)
        AS views,
    scraped_at,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY channel_name, message_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_name, message_id
    ORDER BY scraped_at DESC NULLS LAST, is_stored DESC, id DESC, file_path DESC, position DESC
) = 1
