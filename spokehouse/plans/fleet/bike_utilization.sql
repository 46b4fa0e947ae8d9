-- uses: bike_daily_usage
WITH bikes AS (
    SELECT bikeid,
           CAST(sum(trips_per_day) AS BIGINT) AS n,
           sum(day_seconds) AS seconds,
           (200 * seconds + 3600) // 7200 AS hundredth_hours,
           count(*) AS days,
           count(DISTINCT date_trunc('month', trip_date)) AS months,
           -- Daily means to eighteen decimals, rounded up so that exact halves are not lost.
           sum(day_seconds * 1000000000000000000 // trips_per_day + 1) // days // 1000000000000000
               AS mean_milliseconds,
           CAST(sum(subscriber_trips) AS BIGINT) AS subscribers,
           CAST(sum(customer_trips) AS BIGINT) AS customers,
           max(unique_start_stations) AS most_stations,
           sum(unique_start_stations) AS stations,
           min(trip_date) AS first_date,
           max(trip_date) AS last_date,
           CAST(last_date - first_date AS INT) AS span
    FROM (SELECT *, CAST(total_hours_per_day * 3600 AS HUGEINT) AS day_seconds FROM bike_daily_usage)
    GROUP BY bikeid
)
SELECT bikeid,
       n AS total_trips,
       hundredth_hours / 100 AS total_hours_in_use,
       (200 * n + days) // (2 * days) / 100 AS avg_trips_per_day,
       (200 * seconds + 3600 * days) // (7200 * days) / 100 AS avg_hours_per_day,
       ((mean_milliseconds + 5) // 10 + 30) // 60 / 100 AS avg_trip_duration_minutes,
       days AS active_days,
       months AS active_months,
       avg_trips_per_day AS trips_per_active_day,
       span AS operational_days,
       (200 * hundredth_hours + 24 * span) // nullif(48 * span, 0) / 100 AS utilization_percentage,
       (20000 * subscribers + n) // (2 * n) / 100 AS overall_pct_subscriber,
       subscribers AS total_subscriber_trips,
       customers AS total_customer_trips,
       most_stations AS max_daily_stations_used,
       (200 * stations + days) // (2 * days) / 100 AS avg_daily_stations_used,
       first_date AS first_activity_date,
       last_date AS last_activity_date,
       rank() OVER (ORDER BY n DESC) AS rank_by_trips,
       rank() OVER (ORDER BY hundredth_hours DESC) AS rank_by_hours,
       rank() OVER (ORDER BY avg_trips_per_day DESC) AS rank_by_daily_usage
FROM bikes
