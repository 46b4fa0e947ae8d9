-- uses: trips, hour_labels
SELECT usertype, day_segment AS time_of_day, count(*) AS trips_by_time_of_day,
       total_trips, avg_trip_duration_sec
FROM trips
JOIN hour_labels USING (hour_of_day)
JOIN (
    SELECT usertype, count(*) AS total_trips, avg(duration_seconds) AS avg_trip_duration_sec
    FROM trips
    GROUP BY ALL
) USING (usertype)
GROUP BY ALL
