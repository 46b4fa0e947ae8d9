-- uses: rides
SELECT bikeid,
       greatest(busy_until, stoptime) AS idle_from,
       coalesce(next_starttime, TIMESTAMP '2026-06-15') AS idle_until,
       end_station_id AS station_id,
       (epoch_us(idle_until) - epoch_us(idle_from)) // 3600000000 AS idle_hours,
       next_starttime IS NULL AS still_idle
FROM rides
WHERE bikeid <> '0' AND idle_hours >= 168
