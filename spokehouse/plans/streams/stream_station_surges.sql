-- uses: trips
SELECT station_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS departures, capacity
FROM (
    SELECT start_station_id AS station_id,
           time_bucket(INTERVAL 15 MINUTE, starttime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trips
)
JOIN station_registry USING (station_id)
WHERE capacity > 0
GROUP BY station_id, window_start, capacity
HAVING 4 * departures >= capacity
