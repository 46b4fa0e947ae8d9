SELECT bikeid, stoptime AS last_seen, end_station_id AS station_id,
       end_latitude AS latitude, end_longitude AS longitude,
       count(*) OVER (PARTITION BY bikeid) AS rows_seen
FROM trip_records
WHERE bikeid IS NOT NULL AND stoptime >= starttime
QUALIFY row_number() OVER (
    PARTITION BY bikeid
    ORDER BY stoptime DESC, starttime DESC, filename DESC, file_row_number DESC, load_id DESC
) = 1
