-- uses: counted
WITH cohorts AS (
    SELECT client, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM counted WHERE client != '0.0.0.0' GROUP BY client
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT client) AS active_clients, cohort_size, active_clients / cohort_size AS retention
FROM counted JOIN cohorts USING (client) GROUP BY cohort_week, weeks_later, cohort_size
