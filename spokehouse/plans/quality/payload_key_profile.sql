-- uses: payload_entries
SELECT filename,
       key AS payload_key,
       count(*) AS present_rows,
       objects - count(*) AS absent_rows,
       count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS empty_rows,
       count(coalesce(time, slash_time)) AS time_rows,
       count(number) AS number_rows,
       count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested_rows,
       present_rows - empty_rows - time_rows - number_rows - nested_rows AS text_rows
FROM raw_trips
JOIN payload_entries USING (raw_data)
JOIN (
    SELECT filename, count(*) AS objects
    FROM raw_trips
    WHERE try(json_type(raw_data)) = 'OBJECT'
    GROUP BY ALL
) USING (filename)
GROUP BY filename, key, objects
