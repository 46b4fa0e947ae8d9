-- uses: trips
WITH days AS (
    SELECT start_station_id AS station_id, trip_date, count(*) AS n FROM trips GROUP BY ALL
),
pasts AS (
    SELECT today.*, today.trip_date - past.trip_date AS back, past.n AS past_n
    FROM days AS today
    JOIN days AS past ON past.station_id = today.station_id AND past.trip_date <= today.trip_date
)
SELECT station_id,
       trip_date AS activity_date,
       n AS departures,
       CAST(sum(past_n) FILTER (back < 7) AS BIGINT) AS departures_7d,
       CAST(sum(past_n) FILTER (back < 28) AS BIGINT) AS departures_28d,
       IF(max(back) >= 364, max(IF(back = 364, past_n, 0)), NULL) AS departures_year_ago,
       max(back) >= 28 AND n >= 10 AND n > 3 * sum(IF(back IN (7, 14, 21, 28), past_n, 0)) / 4 AS is_spike
FROM pasts
GROUP BY station_id, trip_date, n
