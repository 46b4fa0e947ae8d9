SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id,
       date_diff('second', starttime, stoptime) AS duration_seconds
FROM trip_records
WHERE starttime IS NOT NULL AND stoptime IS NOT NULL
