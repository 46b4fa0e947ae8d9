-- uses: hourly_departures, current_station_lookup
SELECT hours.station_id, station_name, performance_tier, activity_hour_ts,
       CAST(year(activity_hour_ts) AS INT) AS year,
       CAST(month(activity_hour_ts) AS INT) AS month,
       CAST(day(activity_hour_ts) AS INT) AS day,
       CAST(hour(activity_hour_ts) AS INT) AS hour_of_day,
       departures, subscriber_departures, customer_departures, activity_level,
       CASE WHEN hour_of_day IN (7, 8, 9) THEN 'Morning Peak'
            WHEN hour_of_day IN (17, 18, 19) THEN 'Evening Peak'
            ELSE 'Off-Peak' END AS peak_period,
       IF(isodow(activity_hour_ts) >= 6, 'Weekend', 'Weekday') AS day_type,
       monthname(activity_hour_ts) AS month_name
FROM hourly_departures AS hours
LEFT JOIN current_station_lookup AS known ON known.station_id = trim(hours.station_id, ' ')
