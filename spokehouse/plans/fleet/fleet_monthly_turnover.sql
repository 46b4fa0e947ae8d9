-- uses: trips
WITH active AS (
    SELECT DISTINCT bikeid, CAST(date_trunc('month', starttime) AS DATE) AS month_start
    FROM trips
    WHERE bikeid <> '0'
),
states AS (
    SELECT month_start, first_month, now.bikeid IS NOT NULL AS is_active,
           before.bikeid IS NOT NULL AS was_active
    FROM (SELECT *, min(month_start) OVER (PARTITION BY bikeid) AS first_month FROM active) AS now
    FULL JOIN (SELECT bikeid, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start FROM active)
         AS before USING (bikeid, month_start)
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM active
)
SELECT month_start,
       count(*) FILTER (is_active) AS active_bikes,
       count(*) FILTER (first_month = month_start) AS new_bikes,
       count(*) FILTER (is_active AND was_active) AS continuing_bikes,
       active_bikes - new_bikes - continuing_bikes AS returning_bikes,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_bikes
FROM calendar LEFT JOIN states USING (month_start)
GROUP BY month_start
