WITH
-- uses: _counted
, judged AS (
    SELECT id,
        unnest([
            CASE WHEN message_id IS NULL THEN 'null_message_id' END,
            CASE WHEN channel_name IS NULL THEN 'null_channel_name' END,
            CASE WHEN message_date IS NULL THEN 'null_message_date' END,
            CASE WHEN views IS NULL AND (payload ->> '$.views') IS NOT NULL THEN 'bad_views' END,
            CASE
                WHEN forwards IS NULL AND (payload ->> '$.forwards') IS NOT NULL THEN 'bad_forwards'
            END
        ]) AS rule_name,
        channel_name, message_id
    FROM counted
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
