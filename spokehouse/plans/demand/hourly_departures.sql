-- uses: trips
SELECT start_station_id AS station_id,
       date_trunc('hour', starttime) AS activity_hour_ts,
       count(*) AS departures,
       count(*) FILTER (usertype = 'Subscriber') AS subscriber_departures,
       count(*) FILTER (usertype <> 'Subscriber') AS customer_departures,
       CASE WHEN departures <= 5 THEN 'Very Low Activity'
            WHEN departures <= 10 THEN 'Low Activity'
            WHEN departures <= 20 THEN 'Medium Activity'
            ELSE 'High Activity' END AS activity_level
FROM trips
GROUP BY station_id, activity_hour_ts
