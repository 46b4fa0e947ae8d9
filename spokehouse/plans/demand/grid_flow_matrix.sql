SELECT CAST(floor(start_latitude * 128) AS INT) AS start_row,
       CAST(floor(start_longitude * 128) AS INT) AS start_col,
       CAST(floor(end_latitude * 128) AS INT) AS end_row,
       CAST(floor(end_longitude * 128) AS INT) AS end_col,
       count(*) AS trip_count,
       count(*) - count(start_station_id || end_station_id) AS dockless_trips,
       avg(date_diff('second', starttime, stoptime)) AS avg_duration_seconds,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY start_row, start_col) AS pct_of_origin
FROM trip_records
WHERE date_diff('second', starttime, stoptime) BETWEEN 60 AND 14400
  AND start_latitude BETWEEN 40 AND 41 AND start_longitude BETWEEN -75 AND -73
  AND end_latitude BETWEEN 40 AND 41 AND end_longitude BETWEEN -75 AND -73
GROUP BY start_row, start_col, end_row, end_col
