WITH
-- uses: _lake
SELECT channel_name,
    count(*) AS raw_rows,
    count(message_id) AS fact_rows,
    max(message_date) FILTER (message_id IS NOT NULL) AS last_post_date
FROM (SELECT * FROM raw_messages UNION ALL BY NAME SELECT * FROM records)
GROUP BY channel_name
