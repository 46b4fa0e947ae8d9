-- uses: trips
SELECT trip_year, trip_month,
       count(*) FILTER (year(loaded_at) < 2026) AS trips_before,
       count(*) AS trips_after,
       CAST(sum(duration_seconds) AS BIGINT) AS seconds_after,
       CASE trips_before WHEN 0 THEN 'created' WHEN trips_after THEN 'untouched' ELSE 'refreshed' END
           AS action
FROM trips
GROUP BY trip_year, trip_month
