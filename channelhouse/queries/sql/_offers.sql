-- uses: _posts
, lines AS (
    SELECT channel_name, message_id, message_date, post_day,
        unnest(string_split(message_text, chr(10))) AS line,
        generate_subscripts(string_split(message_text, chr(10)), 1)::INTEGER AS line_number
    FROM posts
    WHERE message_date IS NOT NULL
), line_words AS (
    SELECT * EXCLUDE (line),
        TRY_CAST(replace(
            regexp_extract(line, '(?i)([0-9][0-9,]*(\.[0-9]+)?) ?(birr|etb)', 1), ',', ''
        ) AS DOUBLE) AS price,
        unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM lines
), offers AS (
    SELECT channel_name, message_id, message_date, post_day, line_number, price,
        min(product_name) AS product_name
    FROM line_words JOIN product_terms ON word = term
    WHERE price IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT product_name) = 1
)
