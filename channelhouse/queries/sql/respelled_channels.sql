WITH unlisted AS (
    SELECT channel_name, count(*) AS n_records
    FROM raw_messages ANTI JOIN tracked_channels USING (channel_name)
    GROUP BY channel_name
)
SELECT u.channel_name, min(t.channel_name) AS tracked_name, n_records
FROM unlisted u
JOIN tracked_channels t
    ON ltrim(trim(lower(u.channel_name)), '@ ') = ltrim(trim(lower(t.channel_name)), '@ ')
GROUP BY ALL
HAVING count(*) = 1
