-- uses: typed_payloads
SELECT filename, file_row_number, load_id,
       CASE WHEN raw_data IS NULL THEN 'null_payload'
            WHEN try(json_type(raw_data)) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN starttime IS NULL THEN 'bad_starttime'
            WHEN stoptime IS NULL THEN 'bad_stoptime'
            WHEN starttime > stoptime THEN 'reversed_times'
            WHEN start_station_id IS NULL THEN 'no_start_station'
            WHEN end_station_id IS NULL THEN 'no_end_station'
            WHEN duration_seconds < 60 THEN 'too_short'
            WHEN duration_seconds > 14400 THEN 'too_long' END AS reason,
       IF(duration_seconds IS NULL, 'staging', 'facts') AS lost_at,
       raw_data
FROM typed_payloads
WHERE reason IS NOT NULL
