-- uses: staged_records AS trip_records, build_trip_facts
SELECT trip_id, starttime, stoptime, duration_seconds, start_station_id, end_station_id, bikeid,
       trip_year, trip_month, filename, file_row_number, load_id
FROM build_trip_facts
