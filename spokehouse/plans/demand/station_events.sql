-- uses: trips
SELECT start_station_id AS station_id, starttime AS instant, 1 AS change FROM trips
UNION ALL
SELECT end_station_id, stoptime, -1 FROM trips
