-- uses: visits
SELECT station_id, station_name, latitude, longitude,
       count(DISTINCT visit) AS total_trip_activities,
       count(DISTINCT visit_date) AS active_days_count,
       min(visit_date) AS first_activity_date,
       max(visit_date) AS last_activity_date,
       count(DISTINCT visit) - count(DISTINCT visit) FILTER (year(loaded_at) < 2026) AS added_by_last_batch
FROM (SELECT *, IF(bikeid IS NULL, NULL, (side, usertype, visit_time, bikeid)) AS visit FROM visits)
GROUP BY ALL
