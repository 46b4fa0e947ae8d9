-- uses: route_totals
SELECT start_station_id,
       CAST(row_number() OVER (
           PARTITION BY start_station_id ORDER BY trip_count DESC, last_trip_date DESC, end_station_id
       ) AS INT) AS place,
       end_station_id, trip_count, last_trip_date
FROM route_totals
QUALIFY place <= 3
