-- The status of every lake file, and the records of those that load.
documents AS (
    SELECT file_path, CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM lake_files
), elements AS (
    SELECT file_path,
        unnest(json_extract(document, '$[*]')) AS element,
        generate_subscripts(json_extract(document, '$[*]'), 1) AS position
    FROM documents
    WHERE json_type(document) = 'ARRAY'
), typed AS (
    SELECT file_path, position, element,
        TRY_CAST(regexp_extract((element -> '$.message_id')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
            AS message_id,
        element ->> '$.channel_name' AS channel_name,
        TRY_CAST(element ->> '$.message_date' AS TIMESTAMPTZ) AS message_date,
        element ->> '$.message_text' AS message_text,
        CASE coalesce((element -> '$.has_image')::VARCHAR, 'false')
            WHEN 'true' THEN true WHEN 'false' THEN false
        END AS has_image,
        element ->> '$.image_path' AS image_path,
        TRY_CAST(element ->> '$.scraped_at' AS TIMESTAMPTZ) AS scraped_at,
        coalesce((element -> '$.raw')::VARCHAR, '{}') AS raw_data
    FROM elements
), statuses AS (
    SELECT file_path, CASE
        WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN file_path IN (SELECT file_path FROM typed WHERE json_type(element) <> 'OBJECT')
            THEN 'malformed'
        WHEN file_path IN (
            SELECT file_path FROM typed
            WHERE length(channel_name) > 100
                OR (message_id IS NULL AND (element ->> '$.message_id') IS NOT NULL)
                OR (message_date IS NULL AND (element ->> '$.message_date') IS NOT NULL)
                OR (has_image IS NULL AND (element ->> '$.has_image') IS NOT NULL)
                OR (scraped_at IS NULL AND (element ->> '$.scraped_at') IS NOT NULL)
        ) THEN 'invalid'
        ELSE 'ok'
    END AS status
    FROM documents
), records AS (
    SELECT typed.* FROM typed JOIN statuses USING (file_path) WHERE status = 'ok'
)
