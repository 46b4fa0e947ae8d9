-- uses: staged_records AS trip_records, stage_trips, build_trip_facts, build_station_dimension
-- uses: bike_utilization, hourly_station_activity, popular_routes, trip_duration_analysis
-- uses: user_type_analysis
WITH cells AS (
    UNPIVOT (SELECT 'staged' AS model, [tripduration::VARCHAR] AS tripduration,
                    [starttime::VARCHAR] AS starttime FROM stage_trips
             UNION ALL BY NAME
             SELECT 'stations' AS model, [station_id] AS station_id FROM build_station_dimension
             UNION ALL BY NAME
             SELECT 'facts' AS model, [trip_id] AS trip_id, [starttime::VARCHAR] AS starttime,
                    [start_station_id] AS start_station_id, [end_station_id] AS end_station_id
             FROM build_trip_facts
             UNION ALL BY NAME
             SELECT 'bikes' AS model, [bikeid] AS bikeid, [total_trips::VARCHAR] AS total_trips
             FROM bike_utilization
             UNION ALL BY NAME
             SELECT 'hourly' AS model, [station_id] AS station_id, [departures::VARCHAR] AS departures
             FROM hourly_station_activity
             UNION ALL BY NAME
             SELECT 'routes' AS model, [start_station_id] AS start_station_id,
                    [end_station_id] AS end_station_id, [trip_count::VARCHAR] AS trip_count
             FROM popular_routes
             UNION ALL BY NAME
             SELECT 'durations' AS model, [duration_bucket] AS duration_bucket,
                    [trip_count::VARCHAR] AS trip_count
             FROM trip_duration_analysis
             UNION ALL BY NAME
             SELECT 'users' AS model, [usertype] AS usertype, [total_trips::VARCHAR] AS total_trips
             FROM user_type_analysis)
    ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE boxed
),
tallies AS (
    SELECT model, column_name, boxed[1] AS value, count(*) AS n FROM cells GROUP BY ALL
),
declared AS (
    SELECT test_name, model, unnest(columns) AS column_name
    FROM (VALUES
        ('not_null', 'staged', ['tripduration', 'starttime']),
        ('not_null', 'stations', ['station_id']),
        ('not_null', 'facts', ['trip_id', 'starttime', 'start_station_id']),
        ('not_null', 'bikes', ['bikeid', 'total_trips']),
        ('not_null', 'hourly', ['station_id', 'departures']),
        ('not_null', 'routes', ['start_station_id', 'end_station_id', 'trip_count']),
        ('not_null', 'durations', ['duration_bucket', 'trip_count']),
        ('not_null', 'users', ['usertype', 'total_trips']),
        ('unique', 'stations', ['station_id']),
        ('unique', 'facts', ['trip_id']),
        ('unique', 'bikes', ['bikeid']),
        ('unique', 'durations', ['duration_bucket']),
        ('relationships', 'facts', ['start_station_id', 'end_station_id']),
        ('relationships', 'routes', ['start_station_id', 'end_station_id'])
    ) AS tests (test_name, model, columns)
)
SELECT test_name, model, column_name,
       CAST(coalesce(sum(CASE WHEN value IS NULL THEN IF(test_name = 'not_null', n, 0)
                              WHEN test_name = 'unique' AND n > 1 THEN 1
                              WHEN test_name = 'relationships' AND station_id IS NULL THEN n END), 0)
            AS BIGINT) AS failures,
       IF(failures = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN tallies USING (model, column_name)
LEFT JOIN (SELECT DISTINCT station_id FROM build_station_dimension) ON station_id = value
GROUP BY test_name, model, column_name
UNION ALL
SELECT 'not_null', 'hourly', 'arrivals', NULL, 'error'
