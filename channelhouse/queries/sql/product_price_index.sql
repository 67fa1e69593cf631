WITH
-- uses: _offers
SELECT product_name, date_trunc('month', post_day)::DATE AS month_start,
    count(*) AS offers,
    count(DISTINCT channel_name) AS channels,
    min(price) AS min_price,
    median(price) AS median_price,
    max(price) AS max_price
FROM offers
GROUP BY ALL
