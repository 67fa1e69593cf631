-- uses: _words
, mentions AS (
    SELECT DISTINCT id, channel_name, message_date, post_day, views, product_name
    FROM words JOIN product_terms ON word = term
)
