WITH
-- uses: _posts
, results AS (
    SELECT id, channel_name, result ->> '$.emoticon' AS emoticon,
        TRY_CAST(regexp_extract((result -> '$.count')::VARCHAR, '^[0-9]+$') AS BIGINT) AS n
    FROM (SELECT *, unnest(json_extract(payload, '$.reactions.results[*]')) AS result FROM posts)
)
SELECT channel_name, emoticon,
    sum(n)::BIGINT AS reactions,
    count(DISTINCT id) AS posts,
    sum(n) / sum(sum(n)) OVER (PARTITION BY channel_name) AS share
FROM results
WHERE emoticon IS NOT NULL AND n > 0
GROUP BY channel_name, emoticon
