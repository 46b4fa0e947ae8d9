-- All versions of every source row, numbered from the current one, overall and within each feed.
SELECT *,
       date_diff('second', starttime, stoptime) AS duration_seconds,
       row_number() OVER (source_row ORDER BY loaded_at DESC, load_id DESC, is_reload DESC) AS age,
       row_number() OVER (
           PARTITION BY filename, file_row_number, is_reload ORDER BY loaded_at DESC, load_id DESC
       ) AS age_in_feed,
       bool_and(is_reload) OVER source_row AS only_reloaded
FROM (
    SELECT *, false AS is_reload FROM trip_records
    UNION ALL BY NAME
    SELECT *, true AS is_reload FROM trip_reloads
)
WINDOW source_row AS (PARTITION BY filename, file_row_number)
