-- DuckDB's levenshtein counts bytes, so the three edits are spelled out on code points.
WITH
-- uses: _words
, candidates AS (
    SELECT word, count(DISTINCT id) AS posts, count(DISTINCT channel_name) AS channels
    FROM words
    WHERE length(word) >= 5 AND word NOT IN (SELECT term FROM product_terms)
    GROUP BY word
)
SELECT word, term, product_name, posts, channels
FROM candidates JOIN product_terms ON word[1] = term[1] OR word[-1] = term[-1]
WHERE abs(length(word) - length(term)) <= 1 AND list_bool_or([
    word[:i - 1] = term[:i - 1]
        AND (word[i + 1:] IN (term[i + 1:], term[i:]) OR word[i:] = term[i + 1:])
    FOR i IN range(1, length(word) + 2)
])
