WITH
-- uses: _star
, checks (check_name, table_name, column_name, failures) AS (
    SELECT 'not_null', 'raw_messages', name, value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['message_id', 'channel_name', 'message_date']))
        FROM raw_messages
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', 'dim_channels', name, value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['channel_key', 'channel_name'])) FROM dim_channels
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', 'dim_dates', name, value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['date_key', 'full_date'])) FROM dim_dates
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', 'fct_messages', name, value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['message_id', 'channel_key', 'date_key']))
        FROM fct_messages
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'unique', 'dim_channels', 'channel_key', count(channel_key)
    FROM (SELECT channel_key FROM dim_channels GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_channels', 'channel_name', count(channel_name)
    FROM (SELECT channel_name FROM dim_channels GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_dates', 'date_key', count(date_key)
    FROM (SELECT date_key FROM dim_dates GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_dates', 'full_date', count(full_date)
    FROM (SELECT full_date FROM dim_dates GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'fct_messages', 'message_id', count(message_id)
    FROM (SELECT message_id FROM fct_messages GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'raw_messages', 'channel_name', count(DISTINCT channel_name)
    FROM raw_messages ANTI JOIN tracked_channels USING (channel_name)
    UNION ALL
    SELECT 'accepted_values', 'dim_channels', 'channel_type', count(DISTINCT channel_type)
    FROM dim_channels
    WHERE channel_type NOT IN ('Medical', 'Cosmetics', 'Pharmaceutical', 'Other')
    UNION ALL
    SELECT 'no_future_dates', 'fct_messages', 'message_date', count(*)
    FROM fct_messages
    WHERE message_date > TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
