-- uses: typed_payloads
SELECT IF(starttime <= stoptime, duration_seconds, NULL) AS tripduration,
       starttime, stoptime, start_station_id, start_station_name, start_latitude, start_longitude,
       end_station_id, end_station_name, end_latitude, end_longitude, bikeid, usertype,
       monthname(starttime) AS month_name,
       CASE WHEN starttime > stoptime THEN 'Low Quality'
            WHEN start_station_id || end_station_id IS NOT NULL THEN 'High Quality'
            WHEN coalesce(start_station_name, end_station_name) IS NULL THEN 'Low Quality'
            ELSE 'Medium Quality' END AS data_quality_tier,
       filename, file_modified_time, file_row_number, load_id, loaded_at
FROM typed_payloads
WHERE duration_seconds IS NOT NULL
