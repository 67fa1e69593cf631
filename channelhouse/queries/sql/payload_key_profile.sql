WITH
-- uses: _counted
, objects AS (
    SELECT payload, scraped_at FROM counted WHERE json_type(payload) = 'OBJECT'
)
SELECT entry.key AS payload_key,
    CASE
        WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
        WHEN entry.type = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM objects) AS share,
    min(scraped_at) AS first_seen,
    max(scraped_at) AS last_seen
FROM objects, json_each(payload) AS entry
GROUP BY 1, 2
