-- uses: user_type_analysis
SELECT usertype, trip_year, trip_month, gender,
       ['Winter', 'Spring', 'Summer', 'Fall'][trip_month % 12 // 3 + 1] AS season,
       total_trips,
       CAST(sum(unique_bikes_used) AS BIGINT) AS total_bikes_used,
       CAST(sum(unique_start_stations) AS BIGINT) AS total_start_stations_used,
       CAST(sum(unique_end_stations) AS BIGINT) AS total_end_stations_used,
       (2 * sum(CAST(100 * hourly_avg_duration AS BIGINT)) + count(*)) // (2 * count(*)) / 100
           AS overall_avg_duration,
       (2 * sum(CAST(100 * hourly_avg_age AS BIGINT)) + count(*)) // (2 * count(*)) / 100
           AS overall_avg_age,
       CAST(sum(IF(hour_of_day BETWEEN 6 AND 21, hourly_trips, 0)) AS BIGINT) AS peak_trips,
       CAST(sum(IF(hour_of_day IN (6, 10, 11, 15, 16, 20, 21), hourly_trips, 0)) AS BIGINT)
           AS off_peak_trips,
       (20000 * peak_trips + total_trips) // (2 * total_trips) / 100 AS pct_peak_trips,
       CAST(sum(quick_rides) AS BIGINT) AS total_quick_rides,
       CAST(sum(short_rides) AS BIGINT) AS total_short_rides,
       CAST(sum(medium_rides) AS BIGINT) AS total_medium_rides,
       CAST(sum(long_rides) AS BIGINT) AS total_long_rides,
       count(DISTINCT trip_day) AS active_days,
       count(DISTINCT hour_of_day) AS active_hours
FROM user_type_analysis
GROUP BY usertype, trip_year, trip_month, gender, total_trips
