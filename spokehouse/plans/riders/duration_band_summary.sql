-- uses: trips
SELECT CASE WHEN duration_seconds < 900 THEN '<15 min'
            WHEN duration_seconds < 1800 THEN '15-30 min'
            WHEN duration_seconds <= 3600 THEN '30-60 min'
            ELSE '>60 min' END AS duration_bucket,
       count(*) AS trip_count,
       100 * count(*) / (SELECT count(*) FROM trips) AS pct_of_total_trips,
       avg(age) AS avg_rider_age
FROM trips
GROUP BY duration_bucket
