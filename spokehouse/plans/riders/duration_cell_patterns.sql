-- uses: trip_duration_analysis, hour_labels
SELECT duration_bucket, duration_sub_bucket, usertype, day_type, hour_of_day, trip_month, trip_year,
       CASE WHEN m < 10 THEN 'Quick Trips' WHEN m <= 20 THEN 'Standard Trips'
            WHEN m <= 40 THEN 'Extended Trips' ELSE 'Long Duration' END AS duration_profile,
       CASE WHEN m < 5 THEN 'Quick Commute'
            WHEN m > 30 AND day_type = 'Weekend' THEN 'Leisurely Weekend Ride'
            WHEN m BETWEEN 10 AND 20 AND usertype = 'Subscriber' THEN 'Standard Commute'
            ELSE 'Regular Ride' END AS ride_pattern,
       (2 * CAST(100 * m AS BIGINT) + unique_start_stations) // (2 * unique_start_stations) / 100
           AS avg_duration_per_station,
       peak_period, day_segment, hour_segment
FROM (SELECT *, avg_duration_minutes AS m FROM trip_duration_analysis)
JOIN hour_labels USING (hour_of_day)
