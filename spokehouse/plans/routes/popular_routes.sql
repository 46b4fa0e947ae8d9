-- uses: route_totals, current_station_lookup
SELECT md5(concat(start_station_id, '|', end_station_id)) AS route_id,
       start_station_id,
       origin.station_name AS start_station_name,
       origin.performance_tier AS start_station_tier,
       end_station_id,
       destination.station_name AS end_station_name,
       destination.performance_tier AS end_station_tier,
       trip_count, unique_bikes_used,
       rank() OVER (ORDER BY trip_count DESC) AS overall_rank,
       rank() OVER (PARTITION BY start_station_id ORDER BY trip_count DESC) AS rank_from_start_station,
       rank() OVER (PARTITION BY end_station_id ORDER BY trip_count DESC) AS rank_to_end_station,
       route_totals.* EXCLUDE (start_station_id, end_station_id, trip_count, unique_bikes_used)
FROM route_totals
LEFT JOIN current_station_lookup AS origin ON origin.station_id = start_station_id
LEFT JOIN current_station_lookup AS destination ON destination.station_id = end_station_id
