WITH
-- uses: _words
SELECT channel_type,
    (row_number() OVER (PARTITION BY channel_type ORDER BY count(DISTINCT id) DESC, word))::INTEGER
        AS place,
    word,
    count(DISTINCT id) AS posts,
    count(*) AS occurrences
FROM words
WHERE length(word) >= 4 AND NOT regexp_matches(word, '\p{Nd}')
GROUP BY channel_type, word
QUALIFY place <= 100
