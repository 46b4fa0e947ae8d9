-- uses: row_versions
SELECT CAST(date_trunc('month', starttime) AS DATE) AS month_start, start_station_id, end_station_id,
       count(*) FILTER (age_in_feed = 1 AND NOT is_reload) AS trips_before,
       count(*) FILTER (age = 1) AS trips_after,
       CAST(sum(IF(age_in_feed = 1 AND NOT is_reload, duration_seconds, 0)) AS BIGINT) AS seconds_before,
       CAST(sum(IF(age = 1, duration_seconds, 0)) AS BIGINT) AS seconds_after
FROM row_versions
WHERE start_station_id <> end_station_id AND duration_seconds BETWEEN 60 AND 14400
GROUP BY ALL
HAVING trips_before <> trips_after OR seconds_before <> seconds_after
