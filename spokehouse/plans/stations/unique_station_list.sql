-- uses: visits
SELECT *
FROM (
    SELECT station_id, station_name, latitude, longitude
    FROM visits
    GROUP BY station_id, station_name, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY count(*) DESC, station_name, latitude, longitude
    ) = 1
)
JOIN (
    SELECT station_id,
           count(*) AS observations,
           count(*) FILTER (side = 'start') AS start_observations,
           count(*) FILTER (side = 'end') AS end_observations,
           count(DISTINCT usertype) AS user_types_served
    FROM visits
    GROUP BY ALL
) USING (station_id)
