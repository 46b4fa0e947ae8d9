-- uses: trips
SELECT bikeid, trip_date,
       count(*) AS trips_per_day,
       sum(duration_seconds) / 3600 AS total_hours_per_day,
       avg(duration_seconds) AS avg_duration_seconds,
       count(*) FILTER (usertype = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (usertype = 'Customer') AS customer_trips,
       count(DISTINCT start_station_id) AS unique_start_stations,
       count(DISTINCT end_station_id) AS unique_end_stations,
       min(starttime) AS first_trip_time,
       max(starttime) AS last_trip_time
FROM trips
WHERE bikeid IS NOT NULL
GROUP BY ALL
