WITH tallies AS (
    SELECT trip_year, column_name, value, count(*) AS n
    FROM (
        SELECT CAST(coalesce(year(starttime), 0) AS INT) AS trip_year,
               start_station_id, start_station_name, end_station_id, end_station_name, bikeid, usertype,
               CAST(birth_year AS VARCHAR) AS birth_year, CAST(gender AS VARCHAR) AS gender
        FROM trip_records
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (trip_year))))
    GROUP BY ALL
)
SELECT trip_year, column_name,
       CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(IF(value IS NULL, n, 0)) AS BIGINT) AS null_count,
       CAST(sum(IF(regexp_full_match(value, ' *'), n, 0)) AS BIGINT) AS blank_count,
       count(value) AS distinct_count,
       first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
       max(IF(value IS NULL, 0, n)) AS top_count
FROM tallies
GROUP BY ALL
