-- Each end of a record with an id, a name and a position in the service area.
SELECT *
FROM (
    SELECT 'start' AS side, starttime AS visit_time,
           trim(start_station_id, ' ') AS station_id, trim(start_station_name, ' ') AS station_name,
           start_latitude AS latitude, start_longitude AS longitude,
           usertype, bikeid, loaded_at, stoptime AS other_time
    FROM trip_records
    UNION ALL
    SELECT 'end', stoptime, trim(end_station_id, ' '), trim(end_station_name, ' '),
           end_latitude, end_longitude, usertype, bikeid, loaded_at, starttime
    FROM trip_records
)
WHERE station_id <> '' AND station_name <> ''
  AND latitude BETWEEN 40 AND 41 AND longitude BETWEEN -75 AND -73
