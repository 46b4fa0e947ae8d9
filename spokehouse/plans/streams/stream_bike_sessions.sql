-- uses: trips
WITH marked AS (
    SELECT bikeid, starttime, stoptime, duration_seconds,
           max(stoptime) OVER (
               PARTITION BY bikeid ORDER BY starttime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) + INTERVAL 30 MINUTE >= starttime AS continues
    FROM trips
    WHERE bikeid IS NOT NULL
)
SELECT bikeid, session_start,
       max(stoptime) AS session_end,
       count(*) AS trip_count,
       CAST(sum(duration_seconds) AS BIGINT) AS ride_seconds
FROM (
    SELECT *, max(IF(continues, NULL, starttime)) OVER (PARTITION BY bikeid ORDER BY starttime)
                  AS session_start
    FROM marked
)
GROUP BY ALL
