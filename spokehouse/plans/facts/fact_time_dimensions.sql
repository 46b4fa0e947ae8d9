-- uses: trips, hour_labels
SELECT filename, file_row_number, load_id, starttime, trip_year, trip_month,
       CAST(day(starttime) AS INT) AS trip_day,
       hour_of_day,
       CAST(minute(starttime) AS INT) AS minute_of_hour,
       monthname(starttime) AS month_name,
       CAST(dayofweek(starttime) + 1 AS INT) AS day_of_week,
       day_type,
       day_type = 'Weekend' AS is_weekend,
       peak_period, day_segment,
       ['Winter', 'Spring', 'Summer', 'Fall'][trip_month % 12 // 3 + 1] AS season,
       CAST(date_trunc('month', starttime) AS TIMESTAMP) AS month_partition_key,
       CAST(date_trunc('week', starttime) AS TIMESTAMP) AS week_partition_key,
       CASE WHEN trip_date + 90 < DATE '2026-06-15' THEN 'Historical'
            WHEN trip_date + 30 < DATE '2026-06-15' THEN 'Recent Historical (Last 90 Days)'
            WHEN trip_date + 7 < DATE '2026-06-15' THEN 'Current (Last 30 Days)'
            ELSE 'Recent (Last 7 Days)' END AS data_freshness
FROM trips JOIN hour_labels USING (hour_of_day)
