-- uses: trips
SELECT trip_date,
       count(*) AS trip_count,
       CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
       count(DISTINCT bikeid) AS bikes_used,
       count(DISTINCT start_station_id) AS stations_used
FROM trips
WHERE trip_date BETWEEN DATE '2026-03-15' AND DATE '2026-05-14'
GROUP BY ALL
