-- uses: counted_values
SELECT date_trunc('hour', request_time) AS hour, field, value, count(*) AS total
FROM (
    SELECT *, try_cast(regexp_extract(string_split(object_key, '/')[-1],
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) AS object_start
    FROM counted_values
)
WHERE is_version AND object_start <= date_trunc('hour', request_time) + INTERVAL 3 HOURS
GROUP BY ALL
