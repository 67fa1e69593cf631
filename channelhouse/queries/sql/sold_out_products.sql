WITH
-- uses: _mentions
, marked AS (
    SELECT id,
        contains(lower(message_text), 'sold out') AS is_sold_out,
        TRY_CAST(payload ->> '$.edit_date' AS TIMESTAMPTZ) AS edited,
        (epoch_us(edited) - epoch_us(message_date)) / 3600e6 AS hours
    FROM posts
)
SELECT product_name,
    count(*) AS posts,
    count(*) FILTER (is_sold_out) AS sold_out_posts,
    sold_out_posts / count(*) AS sold_out_share,
    avg(hours) FILTER (is_sold_out AND hours >= 0) AS avg_hours_to_sell
FROM mentions JOIN marked USING (id)
GROUP BY product_name
