WITH
-- uses: _mentions
, items AS (
    SELECT id, product_name, count(DISTINCT id) OVER () AS n,
        count(*) OVER (PARTITION BY product_name) / n AS share
    FROM mentions
), sets AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, NULL AS product_c,
        a.n, a.share * b.share AS by_chance
    FROM items a JOIN items b ON a.id = b.id AND a.product_name < b.product_name
    UNION ALL
    SELECT a.product_name, b.product_name, c.product_name, a.n, a.share * b.share * c.share
    FROM items a
    JOIN items b ON a.id = b.id AND a.product_name < b.product_name
    JOIN items c ON b.id = c.id AND b.product_name < c.product_name
)
SELECT product_a, product_b, product_c, count(*) AS posts, count(*) / n / by_chance AS lift
FROM sets
GROUP BY product_a, product_b, product_c, n, by_chance
HAVING count(*) >= 5 AND count(*) >= n / 500
