-- uses: build_station_dimension
SELECT station_id, station_name, latitude, longitude, performance_tier, total_trip_activities,
       last_activity_date, count(*) OVER (PARTITION BY station_id) AS variant_count
FROM build_station_dimension
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY last_activity_date DESC, total_trip_activities DESC, station_name, latitude, longitude
) = 1
