-- uses: rides
SELECT end_station_id AS from_station_id,
       next_station_id AS to_station_id,
       count(*) AS relocations,
       count(DISTINCT bikeid) AS bikes_moved,
       avg(date_diff('second', stoptime, next_starttime)) AS avg_gap_seconds,
       max(next_starttime) AS last_seen
FROM rides
WHERE bikeid <> '0' AND next_starttime >= stoptime AND next_station_id <> end_station_id
GROUP BY ALL
