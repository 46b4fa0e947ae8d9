-- uses: trips, visits
SELECT side, station_id, count(*) AS trip_count,
       min(starttime) AS first_starttime, max(starttime) AS last_starttime
FROM (
    SELECT 'start' AS side, start_station_id AS station_id, starttime FROM trips
    UNION ALL
    SELECT 'end', end_station_id, starttime FROM trips
)
WHERE station_id NOT IN (SELECT station_id FROM visits)
GROUP BY ALL
