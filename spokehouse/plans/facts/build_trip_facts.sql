-- uses: trips
SELECT md5(strftime(starttime, '%Y-%m-%d %H:%M:%S.%g|') || strftime(stoptime, '%Y-%m-%d %H:%M:%S.%g|')
           || concat(bikeid, '|', start_station_id, '|', end_station_id, '|', file_row_number)) AS trip_id,
       md5(start_station_id || '|' || nullif(end_station_id, start_station_id)) AS route_id,
       starttime, stoptime, trip_year, trip_month, duration_seconds,
       round(km, 2) AS approx_distance_km,
       round(duration_seconds / 60 / nullif(km, 0), 2) AS minutes_per_km,
       start_station_id, start_station_name, end_station_id, end_station_name,
       start_latitude, start_longitude, end_latitude, end_longitude,
       bikeid, original_usertype, usertype, birth_year, gender,
       IF(route_id IS NULL, 'Round Trip', 'Point-to-Point') AS trip_type,
       filename, file_modified_time, file_row_number, load_id, loaded_at
FROM (
    SELECT *, sqrt((111.32 * (end_latitude - start_latitude)) ** 2
                   + (85 * (end_longitude - start_longitude)) ** 2) AS km
    FROM trips
)
