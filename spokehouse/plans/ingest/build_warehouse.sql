-- uses: staged_records AS trip_records, trips, build_station_dimension, bike_utilization
-- uses: hourly_station_activity, popular_routes, trip_duration_analysis, user_type_analysis
SELECT model, materialization, row_count, CAST(coalesce(trip_total, 0) AS BIGINT) AS trip_total
FROM (
    SELECT 'staged', 'table', count(*), count(*) FROM staged_records
    UNION ALL SELECT 'facts', 'table', count(*), count(*) FROM trips
    UNION ALL SELECT 'stations', 'table', count(*), sum(total_trip_activities) FROM build_station_dimension
    UNION ALL SELECT 'bikes', 'view', count(*), sum(total_trips) FROM bike_utilization
    UNION ALL SELECT 'hourly', 'view', count(*), sum(departures) FROM hourly_station_activity
    UNION ALL SELECT 'routes', 'view', count(*), sum(trip_count) FROM popular_routes
    UNION ALL SELECT 'durations', 'view', count(*), sum(trip_count) FROM trip_duration_analysis
    UNION ALL SELECT 'users', 'view', count(*), sum(hourly_trips) FROM user_type_analysis
) AS models (model, materialization, row_count, trip_total)
