SELECT filename, file_row_number, load_id, loaded_at,
       bikeid, starttime, stoptime, start_station_id, end_station_id, usertype,
       count(*) OVER same_trip AS copies,
       count(DISTINCT filename) OVER same_trip AS files
FROM trip_records
WHERE starttime IS NOT NULL AND stoptime IS NOT NULL
WINDOW same_trip AS (PARTITION BY bikeid, starttime, stoptime, start_station_id, end_station_id)
QUALIFY row_number() OVER (same_trip ORDER BY loaded_at, filename, file_row_number, load_id) = 1
