-- The records that count as trips, with what most other statements need to know of them.
SELECT * EXCLUDE (usertype),
       usertype AS original_usertype,
       coalesce(MAP {'subscriber': 'Subscriber', 'customer': 'Customer', 'casual': 'Customer'}
                    [lower(usertype)], 'Unknown') AS usertype,
       CAST(starttime AS DATE) AS trip_date,
       CAST(year(starttime) AS INT) AS trip_year,
       CAST(month(starttime) AS INT) AS trip_month,
       CAST(hour(starttime) AS INT) AS hour_of_day,
       IF(isodow(starttime) >= 6, 'Weekend', 'Weekday') AS day_type,
       IF(birth_year BETWEEN 1900 AND 2026, 2026 - birth_year, 35) AS age,
       coalesce(MAP {1: 'Male', 2: 'Female'}[gender], 'Not Specified') AS gender_category
FROM (
    SELECT *, date_diff('second', date_trunc('second', starttime), date_trunc('second', stoptime))
                  AS duration_seconds
    FROM trip_records
)
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
  AND duration_seconds BETWEEN 60 AND 14400
