WITH raw AS (
    SELECT *, channel_name IS NOT DISTINCT FROM 'vexumbra_pharma'
        OR coalesce(starts_with(image_path, 'data/raw/images/vexumbra_pharma/'), false) AS goes
    FROM raw_messages
), facts AS (
    FROM raw WHERE message_id IS NOT NULL
), items (store, goes) AS (
    SELECT 'lake_files', regexp_matches(file_path, '(^|/)vexumbra_pharma\.json(\.tmp)?$')
    FROM lake_files
    UNION ALL
    SELECT 'image_files', starts_with(image_path, 'data/raw/images/vexumbra_pharma/')
    FROM image_files
    UNION ALL
    SELECT 'image_detections', channel_name IS NOT DISTINCT FROM 'vexumbra_pharma'
        OR coalesce(starts_with(image_path, 'data/raw/images/vexumbra_pharma/'), false)
    FROM image_detections
    UNION ALL SELECT 'raw_messages', goes FROM raw
    UNION ALL SELECT 'fct_messages', goes FROM facts
    UNION ALL SELECT 'dim_channels', bool_and(goes) FROM facts GROUP BY channel_name
    UNION ALL
    SELECT 'dim_dates', bool_and(goes) FROM facts GROUP BY timezone('UTC', message_date)::DATE
), stores (store) AS (
    VALUES ('lake_files'), ('image_files'), ('raw_messages'), ('image_detections'),
        ('dim_channels'), ('dim_dates'), ('fct_messages')
)
SELECT store, count(goes) AS items_before, count(*) FILTER (NOT goes) AS items_after
FROM stores LEFT JOIN items USING (store)
GROUP BY store
