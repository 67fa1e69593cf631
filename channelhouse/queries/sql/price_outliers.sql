WITH
-- uses: _offers
SELECT channel_name, message_id, line_number, product_name, price,
    median(price) OVER product AS median_price,
    price / median_price AS price_ratio
FROM offers
WINDOW product AS (PARTITION BY product_name)
QUALIFY count(*) OVER product >= 5 AND median_price > 0
    AND (price >= 5 * median_price OR 5 * price <= median_price)
