-- uses: classified_trips
SELECT duration_bucket, duration_sub_bucket, usertype, day_type, hour_of_day, trip_month, trip_year,
       count(*) AS trip_count,
       count(DISTINCT start_station_id) AS unique_start_stations,
       count(DISTINCT end_station_id) AS unique_end_stations,
       (200 * sum(age) + count(*)) // (2 * count(*)) / 100 AS avg_rider_age,
       (200 * sum(duration_seconds) + 60 * count(*)) // (120 * count(*)) / 100 AS avg_duration_minutes,
       (100 * min(duration_seconds) + 30) // 60 / 100 AS min_duration_minutes,
       (100 * max(duration_seconds) + 30) // 60 / 100 AS max_duration_minutes,
       (200000 * count(*) + max(all_trips)) // (2 * max(all_trips)) / 1000 AS pct_of_total_trips
FROM (SELECT *, count(*) OVER () AS all_trips FROM classified_trips)
GROUP BY ALL
