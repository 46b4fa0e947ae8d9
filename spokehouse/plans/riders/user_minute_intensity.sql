-- uses: user_type_analysis, hour_labels
SELECT usertype, trip_year, trip_month, trip_day, hour_of_day, minute_of_hour, gender, hourly_trips,
       peak_period_detail,
       IF(hourly_trips * count(*) OVER peers > sum(hourly_trips) OVER peers, 'High ', 'Normal ')
           || IF(hour_of_day BETWEEN 6 AND 21, 'Peak Usage', 'Off-Peak Usage') AS usage_pattern,
       CASE WHEN hourly_trips <= 5 THEN 'Minimal Traffic'
            WHEN hourly_trips <= 10 THEN 'Low Traffic'
            WHEN hourly_trips <= 20 THEN 'Medium Traffic'
            WHEN hourly_trips <= 50 THEN 'High Traffic'
            ELSE 'Very High Traffic' END AS traffic_intensity,
       (200 * hourly_trips + unique_bikes_used) // nullif(2 * unique_bikes_used, 0) / 100
           AS trips_per_bike_per_hour,
       IF((trip_year, trip_month) = (2026, 6), 'Current Month', 'Historical') AS data_recency,
       ['Not Specified', 'Male', 'Female'][gender + 1] AS gender_text,
       IF(isodow(make_date(trip_year, trip_month, trip_day)) >= 6, 'Weekend', 'Weekday') AS day_type,
       day_segment
FROM user_type_analysis JOIN hour_labels USING (hour_of_day)
WINDOW peers AS (PARTITION BY usertype, hour_of_day)
