WITH
-- uses: _offers
, latest AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, product_name ORDER BY message_date DESC, message_id DESC, price
    ) = 1
)
SELECT product_name,
    (row_number() OVER (product ORDER BY price, channel_name))::INTEGER AS place,
    channel_name, message_id, price,
    count(*) OVER product AS sellers,
    median(price) OVER product AS market_price
FROM latest
WINDOW product AS (PARTITION BY product_name)
QUALIFY place <= 3
