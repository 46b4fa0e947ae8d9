-- uses: trips
WITH RECURSIVE ends AS (
    SELECT start_station_id AS station_id, end_station_id AS other FROM trips
    UNION ALL
    SELECT end_station_id, start_station_id FROM trips
),
links AS (
    SELECT station_id, other FROM ends WHERE station_id <> other GROUP BY ALL HAVING count(*) >= 3
),
reachable AS (
    SELECT station_id AS origin, station_id FROM ends
    UNION
    SELECT origin, other FROM reachable JOIN links USING (station_id)
)
SELECT origin AS station_id,
       min(reachable.station_id) AS component_id,
       count(*) AS component_size,
       (SELECT count(*) FROM links WHERE links.station_id = origin) AS link_count
FROM reachable
GROUP BY origin
