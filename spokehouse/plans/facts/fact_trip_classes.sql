-- uses: classified_trips
SELECT filename, file_row_number, load_id, duration_seconds, duration_bucket, duration_sub_bucket,
       CASE WHEN duration_seconds < 300 THEN 'Quick Ride'
            WHEN duration_seconds > 1800 THEN IF(day_type = 'Weekend', 'Weekend Leisure', 'Standard Trip')
            ELSE IF(hour_of_day BETWEEN 7 AND 19, 'Prime Commute', 'Standard Trip') END AS trip_profile,
       CASE WHEN hour_of_day IN (7, 8, 9) THEN 'Morning Peak Quality'
            WHEN hour_of_day IN (17, 18, 19) THEN 'Evening Peak Quality'
            ELSE 'Standard Record' END AS operational_value,
       'Normal Duration' AS duration_validation,
       'High Quality' AS data_quality_tier
FROM classified_trips
