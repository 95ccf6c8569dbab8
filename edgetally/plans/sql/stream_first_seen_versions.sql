-- uses: counted_values
SELECT field, value, request_time AS first_seen, object_key AS first_object FROM counted_values
QUALIFY row_number() OVER (PARTITION BY field, value ORDER BY request_time, object_key) = 1
