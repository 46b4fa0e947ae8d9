-- uses: build_station_dimension
SELECT station_id, station_name, latitude, longitude,
       CAST(DATE '2026-06-15' - last_activity_date AS INT) AS idle_days,
       CASE WHEN idle_days <= 7 THEN 'Active This Week'
            WHEN idle_days <= 30 THEN 'Active This Month'
            ELSE 'Dormant Station' END AS activity_recency,
       CASE WHEN operational_days < 7 THEN 'NEW STATION'
            WHEN idle_days > 30 THEN 'REQUIRES ATTENTION'
            WHEN avg_daily_activities > 50 THEN 'HIGH PERFORMANCE'
            ELSE 'STABLE OPERATION' END AS operational_status
FROM build_station_dimension
