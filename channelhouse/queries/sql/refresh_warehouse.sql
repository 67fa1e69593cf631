WITH landed AS (
    -- uses: land_scraped_messages
), kept_files AS (
    FROM lake_files
    WHERE file_path NOT IN (SELECT scrape_date || '/' || channel_name || '.json' FROM landed)
), loaded AS (
    WITH lake_files AS (FROM kept_files) FROM (
        -- uses: load_message_lake
    )
), photos AS (
    WITH
    -- uses: _photos
    SELECT photo_path AS image_path, photo AS content FROM photos WHERE photo IS NOT NULL
), new_raw AS (
    FROM raw_messages UNION ALL BY NAME FROM loaded UNION ALL BY NAME FROM landed
), new_store AS (
    FROM photos UNION ALL BY NAME FROM image_files ANTI JOIN photos USING (image_path)
), totals AS (
    WITH raw_messages AS (FROM new_raw), image_files AS (FROM new_store), report AS (
        -- uses: run_quality_suite
    ),
    -- uses: _star
    ,
    -- uses: _boxes
    SELECT
        (SELECT count(*) FROM raw_messages) AS raw_rows,
        (SELECT count(*) FROM fct_messages) AS fact_rows,
        (SELECT count(*) FROM dim_channels) AS channel_rows,
        (SELECT count(*) FROM dim_dates) AS date_rows,
        (SELECT count(*) FROM report WHERE status = 'fail') AS failed_checks,
        (SELECT count(*) FROM image_detections) + (SELECT count(*) FROM boxes) AS detection_rows,
        (SELECT count(*) FROM headed) - (SELECT count(*) FROM pictures) AS failed_images
)
UNPIVOT totals ON COLUMNS(*) INTO NAME measure VALUE total
