-- Distinct rides, each with what its bike did before and after it.
SELECT *,
       row_number() OVER in_order AS ride_number,
       max(stoptime) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
       lead(starttime) OVER in_order AS next_starttime,
       lead(start_station_id) OVER in_order AS next_station_id
FROM (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM trip_records
    WHERE bikeid || start_station_id || end_station_id IS NOT NULL AND stoptime >= starttime
)
WINDOW in_order AS (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id)
