WITH stays AS (
    SELECT *, lead(starttime) OVER in_order AS next_starttime, lead(start_station_id) OVER in_order AS next_id
    FROM (
        SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
        FROM trip_records
        WHERE bikeid <> '0' AND stoptime >= starttime
    )
    WINDOW in_order AS (
        PARTITION BY bikeid
        ORDER BY starttime, stoptime, start_station_id NULLS FIRST, end_station_id NULLS FIRST)
), stock AS (
    SELECT end_station_id AS station_id, stock_date,
           count(DISTINCT bikeid) AS bikes,
           count(DISTINCT bikeid) FILTER (next_id <> end_station_id) AS bikes_moved_later
    FROM (SELECT *, CAST(stoptime AS DATE) + CAST(unnest(range(32)) AS INT) AS stock_date FROM stays)
    WHERE end_station_id IS NOT NULL AND stock_date <= DATE '2026-06-15'
      AND stock_date >= stoptime AND stock_date < stoptime + INTERVAL 30 DAYS
      AND (next_starttime IS NULL OR stock_date < next_starttime)
    GROUP BY ALL
)
SELECT stock.*, capacity, IF(bikes > capacity, 0, capacity - bikes) AS free_docks
FROM stock LEFT JOIN station_registry USING (station_id)
