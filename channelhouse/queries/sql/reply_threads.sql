WITH RECURSIVE
-- uses: _posts
, links AS (
    SELECT child.id, child.message_id AS reply_id, parent.id AS parent_id
    FROM posts child JOIN posts parent
        ON parent.channel_name = child.channel_name
        AND parent.message_id::VARCHAR = (child.payload ->> '$.reply_to.reply_to_msg_id')
), traced AS (
    SELECT id, channel_name, message_id, message_id AS reply_id, 0 AS steps
    FROM posts ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.id, channel_name, message_id, links.reply_id, steps + 1
    FROM traced JOIN links ON parent_id = traced.id
)
SELECT channel_name, message_id,
    count(*) AS replies, max(steps) AS depth, max(reply_id) AS last_reply_id
FROM traced
WHERE steps > 0
GROUP BY ALL
