-- The exported messages of tracked channels whose payload has an integer id.
fetched AS (
    SELECT *,
        TRY_CAST(regexp_extract((document -> '$.id')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
            AS message_id,
        (document ->> '$.media._') IS NOT DISTINCT FROM 'MessageMediaPhoto' AS has_image,
        'data/raw/images/' || channel_name || '/' || message_id || '.jpg' AS photo_path
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS document FROM source_messages)
    WHERE channel_name IN (SELECT channel_name FROM tracked_channels) AND message_id IS NOT NULL
)
