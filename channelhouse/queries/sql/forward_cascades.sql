WITH RECURSIVE
-- uses: _posts
, links AS (
    SELECT child.id, parent.id AS parent_id
    FROM posts child JOIN posts parent
        ON parent.channel_name = (child.payload ->> '$.fwd_from.channel_name')
        AND parent.message_id::VARCHAR = (child.payload ->> '$.fwd_from.message_id')
), traced AS (
    SELECT id, channel_name AS root_channel, message_id AS root_message_id, 0 AS depth
    FROM posts ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.id, root_channel, root_message_id, depth + 1
    FROM traced JOIN links ON parent_id = traced.id
)
SELECT channel_name, message_id, root_channel, root_message_id, depth,
    nullif(count(depth) OVER (PARTITION BY root_channel, root_message_id), 0) AS cascade_size
FROM posts LEFT JOIN traced USING (id)
