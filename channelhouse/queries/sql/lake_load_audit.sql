WITH
-- uses: _lake
SELECT file_path, status,
    count(position) AS n_records,
    count(position) - count(message_id) AS null_ids,
    (SELECT count(*) FROM records) AS total_records
FROM statuses LEFT JOIN records USING (file_path)
GROUP BY file_path, status
