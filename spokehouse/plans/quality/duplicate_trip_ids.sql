-- uses: build_trip_facts
SELECT trip_id,
       count(*) AS copies,
       count(DISTINCT filename) AS files,
       count(DISTINCT load_id) AS loads,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       CASE WHEN files > 1 THEN 'copied_file' WHEN loads > 1 THEN 'reloaded_file'
            ELSE 'repeated_row' END AS cause
FROM build_trip_facts
GROUP BY trip_id
HAVING copies > 1
