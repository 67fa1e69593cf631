WITH
-- uses: _offers
, asked AS (
    SELECT channel_name, product_name, message_id, message_date, min(price) AS price
    FROM offers
    GROUP BY ALL
)
SELECT channel_name, product_name, message_id, message_date,
    lag(price) OVER (PARTITION BY channel_name, product_name ORDER BY message_date, message_id)
        AS previous_price,
    price,
    price / nullif(previous_price, 0) AS price_ratio
FROM asked
QUALIFY price <> previous_price
