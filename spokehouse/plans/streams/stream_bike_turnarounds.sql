-- uses: trips
SELECT DISTINCT arrival.bikeid,
       arrival.end_station_id AS station_id,
       arrival.stoptime AS arrived_at,
       departure.starttime AS departed_at,
       date_diff('second', arrived_at, departed_at) AS wait_seconds
FROM trips AS arrival
JOIN trips AS departure
  ON departure.bikeid = arrival.bikeid AND departure.start_station_id = arrival.end_station_id
 AND departure.starttime BETWEEN arrival.stoptime AND arrival.stoptime + INTERVAL 10 MINUTE
WHERE arrival.bikeid <> '0'
