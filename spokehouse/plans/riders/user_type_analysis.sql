-- uses: trips
WITH minutes AS (
    SELECT usertype, trip_year, trip_month,
           CAST(day(starttime) AS INT) AS trip_day,
           hour_of_day,
           CAST(minute(starttime) AS INT) AS minute_of_hour,
           IF(gender IN (1, 2), gender, 0) AS gender,
           count(*) AS hourly_trips,
           count(DISTINCT bikeid) AS unique_bikes_used,
           count(DISTINCT start_station_id) AS unique_start_stations,
           count(DISTINCT end_station_id) AS unique_end_stations,
           (200 * sum(duration_seconds) + count(*)) // (2 * count(*)) / 100 AS hourly_avg_duration,
           min(duration_seconds) AS hourly_min_duration,
           max(duration_seconds) AS hourly_max_duration,
           (200 * sum(age) + count(*)) // (2 * count(*)) / 100 AS hourly_avg_age,
           round(stddev_samp(age) + 1e-12, 2) AS age_std_dev,
           count(*) FILTER (duration_seconds < 300) AS quick_rides,
           count(*) FILTER (duration_seconds BETWEEN 300 AND 900) AS short_rides,
           count(*) FILTER (duration_seconds BETWEEN 900 AND 1800) AS medium_rides,
           count(*) FILTER (duration_seconds > 1800) AS long_rides
    FROM trips
    GROUP BY ALL
)
SELECT *,
       CAST(sum(hourly_trips) OVER (PARTITION BY usertype, gender, trip_year, trip_month) AS BIGINT)
           AS total_trips,
       (2000000 * hourly_trips + total_trips) // (2 * total_trips) / 10000 AS pct_of_user_total
FROM minutes
