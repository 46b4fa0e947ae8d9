-- uses: trips
WITH levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT starttime AS instant, 1 AS change FROM trips
        UNION ALL SELECT stoptime, -1 FROM trips
        UNION ALL SELECT date_trunc('day', starttime), 0 FROM trips
        UNION ALL SELECT date_trunc('day', stoptime), 0 FROM trips
    )
    GROUP BY instant
)
SELECT CAST(instant AS DATE) AS activity_date,
       CAST(max(under_way) AS BIGINT) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at,
       CAST(first(under_way ORDER BY instant) AS BIGINT) AS trips_at_midnight
FROM levels
GROUP BY ALL
HAVING peak_trips > 0
