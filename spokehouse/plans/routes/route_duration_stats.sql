-- uses: trips
WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS n, avg(duration_seconds) AS mean,
           list(duration_seconds ORDER BY duration_seconds) AS ascending
    FROM trips
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT there.start_station_id, there.end_station_id,
       there.n AS trip_count,
       there.mean AS avg_duration_sec,
       there.ascending[(there.n + 1) // 2] AS median_seconds,
       there.ascending[(9 * there.n + 9) // 10] AS p90_seconds,
       coalesce(back.n, 0) AS return_trip_count,
       back.mean AS return_avg_duration_sec,
       there.n - return_trip_count AS imbalance
FROM routes AS there
LEFT JOIN routes AS back
       ON back.start_station_id = there.end_station_id AND back.end_station_id = there.start_station_id
