-- uses: rides
SELECT bikeid,
       CAST(row_number() OVER (PARTITION BY bikeid ORDER BY island) AS INT) AS run_number,
       count(*) AS false_starts,
       first(start_station_id ORDER BY ride_number) AS station_id,
       first(starttime ORDER BY ride_number) AS first_starttime,
       last(stoptime ORDER BY ride_number) AS last_stoptime,
       last(next_starttime ORDER BY ride_number) AS next_ride_at
FROM (
    SELECT *, ride_number - row_number() OVER (PARTITION BY bikeid ORDER BY ride_number) AS island
    FROM rides
    WHERE bikeid <> '0' AND start_station_id = end_station_id
      AND date_diff('second', starttime, stoptime) < 120
)
GROUP BY bikeid, island
HAVING count(*) >= 3
