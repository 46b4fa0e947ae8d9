-- uses: visits
SELECT station_id, station_name, latitude, longitude,
       total AS total_trip_activities,
       days AS active_days_count,
       (200 * total + days) // (2 * days) / 100 AS avg_daily_activities,
       subscribers AS subscriber_activities,
       customers AS customer_activities,
       (20000 * subscribers + total) // nullif(2 * total, 0) / 100 AS pct_subscriber,
       first_activity_date, last_activity_date,
       CAST(last_activity_date - first_activity_date AS INT) AS operational_days,
       CASE WHEN total <= 1000 THEN 'Tier 5: Niche Station'
            WHEN total <= 2000 THEN 'Tier 4: Low Traffic'
            WHEN total <= 5000 THEN 'Tier 3: Medium Traffic'
            WHEN total <= 10000 THEN 'Tier 2: High Traffic'
            ELSE 'Tier 1: Super Station' END AS performance_tier
FROM (
    SELECT station_id, station_name, latitude, longitude,
           count(DISTINCT visit) AS total,
           count(DISTINCT visit) FILTER (usertype = 'Subscriber') AS subscribers,
           count(DISTINCT visit) FILTER (usertype = 'Customer') AS customers,
           count(DISTINCT visit_date) AS days,
           min(visit_date) AS first_activity_date,
           max(visit_date) AS last_activity_date
    FROM (SELECT *, IF(bikeid IS NULL, NULL, (side, usertype, visit_time, bikeid)) AS visit FROM visits)
    GROUP BY ALL
)
