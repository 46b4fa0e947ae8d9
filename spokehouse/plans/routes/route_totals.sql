-- uses: trips
SELECT start_station_id, end_station_id,
       count(*) AS trip_count,
       count(DISTINCT bikeid) AS unique_bikes_used,
       count(*) FILTER (hour_of_day IN (7, 8, 9)) AS morning_peak_trips,
       count(*) FILTER (hour_of_day IN (17, 18, 19)) AS evening_peak_trips,
       count(*) FILTER (day_type = 'Weekend') AS weekend_trips,
       count(*) FILTER (usertype = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (usertype = 'Customer') AS customer_trips,
       count(*) FILTER (gender = 1) AS male_riders,
       count(*) FILTER (gender = 2) AS female_riders,
       count(DISTINCT trip_year) AS active_years,
       count(DISTINCT trip_month) AS active_months,
       min(starttime) AS first_trip_date,
       max(starttime) AS last_trip_date
FROM trips
WHERE start_station_id <> end_station_id
GROUP BY ALL
