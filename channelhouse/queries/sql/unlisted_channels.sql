SELECT channel_name AS value_field, count(*) AS n_records
FROM raw_messages ANTI JOIN tracked_channels USING (channel_name)
WHERE channel_name IS NOT NULL
GROUP BY channel_name
