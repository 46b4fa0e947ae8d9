WITH starts AS (
    SELECT DISTINCT filename, file_row_number, load_id, start_station_id, starttime,
           start_latitude, start_longitude,
           coalesce(start_latitude BETWEEN 40 AND 41 AND start_longitude BETWEEN -75 AND -73, false)
               AS is_good
    FROM trip_records
    WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL
)
SELECT bad.filename, bad.file_row_number, bad.load_id, bad.start_station_id, bad.starttime,
       good.start_latitude AS repaired_latitude,
       good.start_longitude AS repaired_longitude,
       good.starttime AS observed_at
FROM (SELECT * FROM starts WHERE NOT is_good) AS bad
LEFT JOIN (SELECT * FROM starts WHERE is_good) AS good
       ON good.start_station_id = bad.start_station_id AND good.starttime <= bad.starttime
QUALIFY row_number() OVER (
    PARTITION BY bad.filename, bad.file_row_number, bad.load_id
    ORDER BY good.starttime DESC, good.start_latitude, good.start_longitude
) = 1
