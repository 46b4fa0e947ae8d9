-- uses: bike_utilization
SELECT bikeid, total_trips,
       CAST(DATE '2026-06-15' - last_activity_date AS INT) AS idle_days,
       utilization_percentage,
       CASE WHEN total_trips < 500 THEN 'Underutilized'
            WHEN total_trips < 1000 THEN 'Low Performance'
            WHEN total_trips <= 2000 THEN 'Medium Performance'
            ELSE 'High Performance' END AS performance_tier,
       CASE WHEN idle_days > 90 THEN 'INACTIVE (>90 days)'
            WHEN idle_days > 30 THEN 'Inactive > 30 days'
            WHEN total_trips BETWEEN 101 AND 499 THEN 'Underperforming'
            WHEN utilization_percentage < 5 THEN 'Low Utilization'
            ELSE 'Normal Operation' END AS maintenance_flag,
       CASE WHEN idle_days <= 7 THEN 'Active Recently'
            WHEN idle_days <= 30 THEN 'Active This Month'
            WHEN idle_days <= 90 THEN 'Active Last Quarter'
            ELSE 'Inactive' END AS current_status
FROM bike_utilization
