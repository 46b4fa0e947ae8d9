-- uses: visits
WITH months AS (
    SELECT station_id, station_name, latitude, longitude,
           CAST(date_trunc('month', visit_time) AS DATE) AS valid_from
    FROM visits
    GROUP BY station_id, station_name, latitude, longitude, valid_from
    QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name, latitude, longitude
    ) = 1
),
changes AS (
    SELECT *
    FROM months
    QUALIFY (station_name, latitude, longitude) IS DISTINCT FROM
            lag((station_name, latitude, longitude)) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id,
       CAST(row_number() OVER in_order AS INT) AS version_number,
       station_name, latitude, longitude, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from)
