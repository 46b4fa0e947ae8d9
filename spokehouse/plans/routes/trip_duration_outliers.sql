-- uses: trips
WITH judged AS (
    SELECT DISTINCT filename, file_row_number, load_id, start_station_id, end_station_id, duration_seconds
    FROM trips
    WHERE start_station_id <> end_station_id
),
medians AS (
    SELECT start_station_id, end_station_id,
           list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS median_seconds
    FROM judged
    GROUP BY ALL
    HAVING count(*) >= 20
),
spreads AS (
    SELECT start_station_id, end_station_id, median_seconds,
           list_sort(list(abs(duration_seconds - median_seconds)))[(count(*) + 1) // 2] AS mad_seconds
    FROM judged JOIN medians USING (start_station_id, end_station_id)
    GROUP BY ALL
)
SELECT *, IF(duration_seconds > median_seconds, 'slow', 'fast') AS direction
FROM judged JOIN spreads USING (start_station_id, end_station_id)
WHERE abs(duration_seconds - median_seconds) > 5 * greatest(mad_seconds, 30)
