SELECT filename, load_id,
       CAST(row_number() OVER (PARTITION BY filename ORDER BY min(loaded_at), load_id) AS INT)
           AS load_number,
       min(loaded_at) AS loaded_at,
       date_diff('second', max(file_modified_time), min(loaded_at)) AS delay_seconds,
       count(*) AS row_count,
       count(*) - count(raw_data) AS null_payloads,
       count(*) - count(DISTINCT file_row_number) AS repeated_rows,
       max(file_row_number) - min(file_row_number) + 1 - count(DISTINCT file_row_number) AS missing_rows,
       count(*) FILTER (step > 1) AS gap_count,
       greatest(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT *, file_row_number - lag(file_row_number) OVER (
                  PARTITION BY filename, load_id ORDER BY file_row_number
              ) AS step
    FROM raw_trips
)
GROUP BY filename, load_id
