-- uses: route_totals, route_rider_profiles
SELECT start_station_id, end_station_id,
       CASE WHEN idle > 180 THEN 'Dormant (>6 months)'
            WHEN idle > 90 THEN 'Declining (3-6 months)'
            WHEN trip_count < 10 AND active_months >= 3 THEN 'Low Volume'
            WHEN trip_count >= 50 AND idle <= 7 THEN 'High Performing'
            ELSE 'Stable' END AS route_health_status,
       CASE WHEN pct_morning_peak > 60 THEN 'Increase morning bike availability'
            WHEN pct_evening_peak > 60 THEN 'Increase evening bike availability'
            WHEN unique_bikes_used < 5 AND trip_count > 100 THEN 'Consider adding more bikes'
            WHEN idle > 90 THEN 'Review route viability'
            ELSE 'No action needed' END AS operational_recommendation,
       CAST(round(0.0005 * trip_count + 2 * active_months + 0.5 * unique_bikes_used
                  + IF(idle <= 30, 20, 0) + IF(pct_subscriber > 70, 10, 0)) AS BIGINT)
           AS route_efficiency_score
FROM (SELECT *, DATE '2026-06-15' - CAST(last_trip_date AS DATE) AS idle FROM route_totals)
JOIN route_rider_profiles USING (start_station_id, end_station_id, trip_count)
