WITH
-- uses: _mentions
SELECT product_name,
    (rank() OVER (ORDER BY count(id) DESC))::INTEGER AS product_rank,
    count(id) AS posts,
    count(DISTINCT channel_name) AS channels,
    coalesce(sum(views), 0)::BIGINT AS total_views,
    max(message_date) AS last_mentioned
FROM (SELECT DISTINCT product_name FROM product_terms) LEFT JOIN mentions USING (product_name)
GROUP BY product_name
