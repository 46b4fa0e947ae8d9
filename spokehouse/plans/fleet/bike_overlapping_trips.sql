-- uses: rides
SELECT bikeid, starttime, stoptime, start_station_id, end_station_id, busy_until,
       date_diff('second', starttime, least(busy_until, stoptime)) AS overlap_seconds
FROM rides
WHERE starttime < busy_until
