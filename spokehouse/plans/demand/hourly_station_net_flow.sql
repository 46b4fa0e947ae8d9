-- uses: station_events
SELECT station_id,
       date_trunc('hour', instant) AS activity_hour_ts,
       count(*) FILTER (change = 1) AS departures,
       count(*) FILTER (change = -1) AS arrivals,
       CAST(sum(change) AS BIGINT) AS net_flow
FROM station_events
GROUP BY ALL
