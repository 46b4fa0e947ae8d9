-- uses: payload_entries
-- Every raw row with its trip fields. t, s, n and w map keys to times, slash times, numbers and words.
SELECT raw_data, filename, file_row_number, file_modified_time, load_id, loaded_at, t, s, n,
       CASE WHEN filename LIKE '%2015%' THEN s['starttime']
            WHEN early OR late THEN t['stoptime']
            ELSE coalesce(t['started_at'], t['starttime'], t['col2']) END AS starttime,
       CASE WHEN filename LIKE '%2015%' THEN s['stoptime']
            WHEN early OR late THEN t['start_station_id']
            ELSE coalesce(t['ended_at'], t['stoptime'], t['col3']) END AS stoptime,
       IF(early OR late, w['start_station_latitude'],
          coalesce(w['start_station_id'], w['col4'])) AS start_station_id,
       coalesce(w[IF(late, 'start_station_longitude', 'start_station_name')], w['col5'])
           AS start_station_name,
       IF(early OR late, n['end_station_name'],
          coalesce(n['start_lat'], n['start_station_latitude'], n['start_latitude'], n['col6']))
           AS start_latitude,
       IF(early OR late, n['bikeid'],
          coalesce(n['start_lng'], n['start_station_longitude'], n['start_longitude'], n['col7']))
           AS start_longitude,
       coalesce(w[IF(late, 'end_station_longitude', 'end_station_id')], w['col8']) AS end_station_id,
       IF(early, w['end_station_latitude'],
          coalesce(w[IF(late, 'start_station_name', 'end_station_name')], w['col9']))
           AS end_station_name,
       IF(early OR late, n[IF(early, 'end_station_longitude', 'end_station_latitude')],
          coalesce(n['end_lat'], n['end_station_latitude'], n['end_latitude'], n['col10']))
           AS end_latitude,
       IF(early OR late, n[IF(early, 'end_station_latitude', 'end_station_id')],
          coalesce(n['end_lng'], n['end_station_longitude'], n['end_longitude'], n['col11']))
           AS end_longitude,
       IF(early OR late, w['tripduration'], coalesce(w['bikeid'], w['col12'])) AS bikeid,
       coalesce(
           MAP {'Subscriber': 'Subscriber', 'member': 'Subscriber',
                'Customer': 'Customer', 'casual': 'Customer'}[w['usertype']],
           MAP {'member': 'Subscriber', 'casual': 'Customer'}[membership],
           w['col13']
       ) AS usertype,
       date_diff('second', date_trunc('second', starttime), date_trunc('second', stoptime))
           AS duration_seconds
FROM (
    SELECT *, regexp_matches(filename, '202[234]') AS early, filename LIKE '%2025%' AS late
    FROM raw_trips
)
LEFT JOIN (
    SELECT raw_data,
           map_from_entries(list((key, time))) AS t,
           map_from_entries(list((key, slash_time))) AS s,
           map_from_entries(list((key, number))) AS n,
           map_from_entries(list((key, nullif(trim(text, ' '), '')))) AS w,
           max(text) FILTER (key = 'member_casual') AS membership
    FROM payload_entries
    GROUP BY raw_data
) USING (raw_data)
