-- uses: bike_utilization
SELECT bikeid,
       coalesce(CASE WHEN total_trips > 1000 THEN IF(avg_trips_per_day > 5, 'Top Performer', NULL)
                     WHEN total_trips >= 500 THEN IF(avg_trips_per_day > 3, 'Reliable Workhorse', NULL)
                     WHEN total_trips < 100 THEN IF(operational_days > 180, 'Occasional Use', NULL) END,
                'Standard Bike') AS bike_profile,
       ['Limited Usage', 'Seasonal Usage', 'Year-round Usage'][least(active_months // 3, 2) + 1]
           AS usage_pattern,
       CAST(round(0.0005 * total_trips + 2 * active_months
                  + 0.3 * CAST(utilization_percentage AS DECIMAL(16, 2))
                  + IF(last_activity_date + 30 >= DATE '2026-06-15', 20, 0)) AS BIGINT) AS efficiency_score,
       monthname(first_activity_date) AS first_activity_month,
       monthname(last_activity_date) AS last_activity_month,
       last_activity_month AS recent_month_name
FROM bike_utilization
