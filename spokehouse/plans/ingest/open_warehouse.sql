-- uses: staged_records AS trip_records, bike_utilization, hourly_station_activity, popular_routes
-- uses: trip_duration_analysis, user_type_analysis
WITH days (reporting_date) AS (VALUES (DATE '2026-06-15'), (DATE '2026-07-10'))
SELECT reporting_date, model, label, count(*) AS row_count, CAST(sum(trips) AS BIGINT) AS trip_total
FROM days, LATERAL (
    SELECT 'bikes', total_trips,
           CASE WHEN last_activity_date >= reporting_date - 7 THEN 'Active Recently'
                WHEN last_activity_date >= reporting_date - 30 THEN 'Active This Month'
                WHEN last_activity_date >= reporting_date - 90 THEN 'Active Last Quarter'
                ELSE 'Inactive' END
    FROM bike_utilization
    UNION ALL
    SELECT 'hourly', departures, coalesce(performance_tier, 'Unmatched') FROM hourly_station_activity
    UNION ALL
    SELECT 'routes', trip_count,
           CASE WHEN last_trip_date < reporting_date - 180 THEN 'Dormant (>6 months)'
                WHEN last_trip_date < reporting_date - 90 THEN 'Declining (3-6 months)'
                WHEN trip_count < 10 AND active_months >= 3 THEN 'Low Volume'
                WHEN trip_count >= 50 AND last_trip_date >= reporting_date - 7 THEN 'High Performing'
                ELSE 'Stable' END
    FROM popular_routes
    UNION ALL
    SELECT model, trips,
           IF(trip_year = year(reporting_date) AND trip_month = month(reporting_date),
              'Current Month', 'Historical')
    FROM (
        SELECT 'durations' AS model, trip_count AS trips, trip_year, trip_month FROM trip_duration_analysis
        UNION ALL
        SELECT 'users', hourly_trips, trip_year, trip_month FROM user_type_analysis
    )
) AS labelled (model, trips, label)
GROUP BY ALL
