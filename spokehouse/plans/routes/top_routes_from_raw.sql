-- uses: typed_payloads
SELECT CAST(year(starttime) AS INT) AS trip_year, start_station_id, end_station_id,
       count(*) AS trip_count,
       rank() OVER (PARTITION BY trip_year ORDER BY count(*) DESC) AS route_rank
FROM typed_payloads
WHERE start_station_id <> end_station_id AND duration_seconds BETWEEN 60 AND 14400
GROUP BY trip_year, start_station_id, end_station_id
QUALIFY route_rank <= 10
