-- uses: payload_entries
-- Every raw row with the layout that its file's name implies and the list of those that it fits.
SELECT raw_trips.*,
       CASE WHEN filename LIKE '%2015%' THEN 'slash'
            WHEN regexp_matches(filename, '202[2345]') THEN 'shifted'
            ELSE 'plain' END AS named_layout,
       [IF(list_has_all(slashed, ['starttime', 'stoptime']), 'slash', ''),
        IF(list_has_all(timed, ['stoptime', 'start_station_id']), 'shifted', ''),
        IF(list_has_any(timed, ['started_at', 'starttime', 'col2'])
           AND list_has_any(timed, ['ended_at', 'stoptime', 'col3']), 'plain', '')] AS layouts
FROM raw_trips
LEFT JOIN (
    SELECT raw_data,
           list(key) FILTER (time IS NOT NULL) AS timed,
           list(key) FILTER (slash_time IS NOT NULL) AS slashed
    FROM payload_entries
    GROUP BY raw_data
) USING (raw_data)
