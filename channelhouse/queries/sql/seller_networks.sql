WITH RECURSIVE
-- uses: _posts
, uses AS (
    SELECT channel_name, handle
    FROM (
        SELECT id, channel_name,
            unnest(regexp_extract_all(lower(message_text), '@([a-z0-9_]+)', 1)) AS handle
        FROM posts
        WHERE (payload ->> '$.fwd_from') IS NULL
    )
    GROUP BY ALL
    HAVING count(DISTINCT id) >= 3
), reached AS (
    SELECT channel_name, channel_name AS other FROM uses
    UNION
    SELECT reached.channel_name, b.channel_name
    FROM reached JOIN uses a ON a.channel_name = other JOIN uses b USING (handle)
)
SELECT channel_name,
    count(DISTINCT handle) AS handles,
    min(other) AS network_name,
    count(DISTINCT other) AS network_size
FROM reached JOIN uses USING (channel_name)
GROUP BY channel_name
