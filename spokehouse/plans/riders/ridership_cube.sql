-- uses: trips
SELECT coalesce(CAST(trips.trip_year AS VARCHAR), 'All') AS trip_year,
       coalesce(trips.usertype, 'All') AS usertype,
       coalesce(trips.gender_category, 'All') AS gender_category,
       coalesce(trips.day_type, 'All') AS day_type,
       count(*) AS trip_count,
       avg(duration_seconds) AS avg_duration_seconds,
       count(DISTINCT bikeid) AS unique_bikes,
       count(DISTINCT start_station_id) AS unique_start_stations
FROM trips
GROUP BY CUBE (trips.trip_year, trips.usertype, trips.gender_category, trips.day_type)
HAVING count(*) > 0
