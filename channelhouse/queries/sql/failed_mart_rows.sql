WITH
-- uses: _star
, mart_rows AS (
    SELECT 'dim_channels' AS table_name, * FROM dim_channels
    UNION ALL BY NAME SELECT 'dim_dates' AS table_name, * FROM dim_dates
    UNION ALL BY NAME SELECT 'fct_messages' AS table_name, * FROM fct_messages
), keys (table_name, column_name, is_unique) AS (
    VALUES ('dim_channels', 'channel_key', true), ('dim_channels', 'channel_name', true),
        ('dim_dates', 'date_key', true), ('dim_dates', 'full_date', true),
        ('fct_messages', 'message_id', true), ('fct_messages', 'channel_key', false),
        ('fct_messages', 'date_key', false)
), cells AS (
    SELECT *, CASE column_name
            WHEN 'channel_key' THEN channel_key::VARCHAR WHEN 'channel_name' THEN channel_name
            WHEN 'date_key' THEN date_key::VARCHAR WHEN 'full_date' THEN full_date::VARCHAR
            ELSE message_id::VARCHAR END AS cell
    FROM mart_rows JOIN keys USING (table_name)
), failures AS (
    SELECT 'not_null' AS check_name, * FROM cells WHERE cell IS NULL
    UNION ALL BY NAME (
        SELECT 'unique' AS check_name, * FROM cells WHERE is_unique
        QUALIFY count(cell) OVER (PARTITION BY table_name, column_name, cell) > 1
    )
    UNION ALL BY NAME
    SELECT 'accepted_values' AS check_name, 'channel_type' AS column_name, * FROM mart_rows
    WHERE channel_type NOT IN ('Medical', 'Cosmetics', 'Pharmaceutical', 'Other')
    UNION ALL BY NAME
    SELECT 'no_future_dates' AS check_name, 'message_date' AS column_name, * FROM mart_rows
    WHERE message_date > TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT check_name, table_name, column_name, channel_key, date_key, channel_name, channel_type,
    message_id, message_date, scraped_at
FROM failures
