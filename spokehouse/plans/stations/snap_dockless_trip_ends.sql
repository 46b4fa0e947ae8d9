SELECT filename, file_row_number, load_id, end_latitude, end_longitude, station_id,
       sqrt((111.32 * (latitude - end_latitude)) ** 2 + (85 * (longitude - end_longitude)) ** 2)
           AS distance_km
FROM (
    SELECT * FROM trip_records
    WHERE end_station_id IS NULL AND end_latitude BETWEEN 40 AND 41 AND end_longitude BETWEEN -75 AND -73
)
LEFT JOIN station_registry
       ON sqrt((111.32 * (latitude - end_latitude)) ** 2 + (85 * (longitude - end_longitude)) ** 2) <= 0.25
QUALIFY row_number() OVER (
    PARTITION BY filename, file_row_number, load_id ORDER BY distance_km, station_id
) = 1
