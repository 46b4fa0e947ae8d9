-- uses: trip_duration_analysis
SELECT duration_bucket, duration_sub_bucket, usertype, day_type, hour_of_day, trip_month, trip_year,
       trip_count,
       ['Winter', 'Spring', 'Summer', 'Fall'][trip_month % 12 // 3 + 1] AS season,
       monthname(first_day) AS month_name,
       'Q' || quarter(first_day) AS quarter,
       strftime(first_day, '%Y-%m') AS year_month,
       rank() OVER (PARTITION BY duration_bucket ORDER BY trip_count DESC) AS bucket_popularity_rank,
       rank() OVER (PARTITION BY usertype ORDER BY trip_count DESC) AS user_type_rank,
       rank() OVER (PARTITION BY season ORDER BY trip_count DESC) AS seasonal_rank,
       rank() OVER (PARTITION BY first_day ORDER BY trip_count DESC) AS monthly_rank,
       CASE WHEN trip_count <= 100 THEN 'Niche'
            WHEN trip_count <= 500 THEN 'Low Volume'
            WHEN trip_count <= 1000 THEN 'Medium Volume'
            ELSE 'High Volume' END AS volume_category,
       IF(year_month = '2026-06', 'Current Month', 'Historical') AS time_recency
FROM (SELECT *, make_date(trip_year, trip_month, 1) AS first_day FROM trip_duration_analysis)
