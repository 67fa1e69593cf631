-- Raw rows with their payload, if it is JSON, and its counters, if they are 32-bit integers.
counted AS (
    SELECT *,
        TRY_CAST(regexp_extract(payload ->> '$.views', '^[+-]?[0-9]+$') AS INTEGER) AS views,
        TRY_CAST(regexp_extract(payload ->> '$.forwards', '^[+-]?[0-9]+$') AS INTEGER) AS forwards
    FROM (SELECT *, TRY_CAST(raw_data AS JSON) AS payload FROM raw_messages)
)
