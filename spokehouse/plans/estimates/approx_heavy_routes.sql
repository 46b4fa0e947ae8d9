-- uses: route_totals
SELECT start_station_id, end_station_id,
       trip_count AS approx_trip_count,
       CAST(sum(trip_count) OVER () AS BIGINT) AS total_trips
FROM route_totals
QUALIFY 500 * trip_count >= total_trips
