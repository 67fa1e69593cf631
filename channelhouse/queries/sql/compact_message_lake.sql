WITH
-- uses: _lake
SELECT split_part(file_path, '/', 1) AS scrape_day, channel_name,
    count(*) AS n_records,
    count(DISTINCT file_path) AS n_files,
    min(message_id) AS first_message_id,
    max(message_id) AS last_message_id,
    coalesce(sum(length(message_text)), 0)::BIGINT AS text_characters
FROM records
GROUP BY ALL
