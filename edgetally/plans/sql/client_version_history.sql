-- uses: counted
WITH daily AS (
    SELECT client, day, ruby FROM counted WHERE ruby IS NOT NULL AND client != '0.0.0.0'
    GROUP BY client, day, ruby
    QUALIFY row_number() OVER (PARTITION BY client, day ORDER BY count(*) DESC, ruby DESC) = 1
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY day)
        - row_number() OVER (PARTITION BY client, ruby ORDER BY day) AS stretch
    FROM daily
)
SELECT client, ruby, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY client ORDER BY min(day)) AS valid_to, count(*) AS active_days
FROM stretches GROUP BY client, ruby, stretch
