-- uses: station_events
SELECT station_id, activity_date,
       CAST(greatest(max(outflow), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(-min(outflow), 0) AS BIGINT) AS docks_needed,
       CAST(sum(change) AS BIGINT) AS net_flow,
       capacity,
       bikes_needed + docks_needed > capacity AS needs_truck
FROM (
    SELECT *, CAST(instant AS DATE) AS activity_date,
           sum(change) OVER (PARTITION BY station_id, activity_date ORDER BY instant) AS outflow
    FROM station_events
)
LEFT JOIN station_registry USING (station_id)
GROUP BY station_id, activity_date, capacity
