-- uses: popular_routes
SELECT row_number() OVER (
           ORDER BY trip_count DESC, last_trip_date DESC, start_station_id, end_station_id
       ) AS line_position,
       start_station_id, start_station_name, end_station_id, end_station_name,
       trip_count, last_trip_date
FROM popular_routes
