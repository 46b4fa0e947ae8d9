-- uses: row_versions
SELECT filename, file_row_number, load_id, loaded_at, starttime, stoptime, duration_seconds,
       start_station_id, end_station_id, bikeid, usertype,
       CASE WHEN only_reloaded THEN 'inserted' WHEN is_reload THEN 'updated' ELSE 'kept' END AS outcome
FROM row_versions
WHERE age = 1 AND start_station_id || end_station_id IS NOT NULL
  AND duration_seconds BETWEEN 60 AND 14400
