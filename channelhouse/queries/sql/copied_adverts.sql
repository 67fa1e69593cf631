WITH
-- uses: _posts
, own AS (
    SELECT *, regexp_extract_all(lower(message_text), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM posts
    WHERE (payload ->> '$.fwd_from') IS NULL
)
SELECT CASE WHEN len(words) > 0 THEN array_to_string(words, ' ')
        ELSE regexp_replace(message_text, '[\s\v\p{Z}]+', '', 'g') END AS wording,
    len(words) AS n_words,
    first(channel_name ORDER BY message_date NULLS LAST, channel_name) AS first_channel,
    min(message_date) AS first_posted,
    max(message_date) AS last_posted,
    count(DISTINCT channel_name) AS channels,
    count(*) AS posts
FROM own
WHERE wording != ''
GROUP BY wording, n_words
HAVING channels > 1
