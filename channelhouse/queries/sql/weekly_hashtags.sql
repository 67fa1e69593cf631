-- units has an element per UTF-16 unit: the character, or '' for the second half of a wide one.
WITH
-- uses: _posts
, marks AS (
    SELECT id, channel_name, post_day,
        TRY_CAST(entity ->> '$.offset' AS BIGINT) AS start,
        TRY_CAST(entity ->> '$.length' AS BIGINT) AS size,
        flatten([
            CASE WHEN unicode(c) > 65535 THEN [c, ''] ELSE [c] END
            FOR c IN regexp_extract_all(message_text, '(?s).')
        ]) AS units
    FROM (SELECT *, unnest(json_extract(payload, '$.entities[*]')) AS entity FROM posts)
    WHERE (entity ->> '$._') = 'MessageEntityHashtag' AND post_day IS NOT NULL
)
SELECT date_trunc('week', post_day)::DATE AS week_start,
    lower(array_to_string(units[start + 1:start + size], '')) AS hashtag,
    count(*) AS uses,
    count(DISTINCT id) AS posts,
    count(DISTINCT channel_name) AS channels
FROM marks
WHERE start >= 0 AND size > 0 AND start + size <= len(units)
    AND units[start + 1] <> '' AND units[start + size + 1] IS DISTINCT FROM ''
GROUP BY ALL
