-- uses: typed_payloads
SELECT load_id,
       CASE WHEN year(loaded_at) < 2025 THEN 1 WHEN year(loaded_at) = 2025 THEN 2 ELSE 3 END
           AS run_number,
       count(*) AS raw_rows,
       count(duration_seconds) AS staged_rows,
       min(starttime) FILTER (stoptime IS NOT NULL) AS first_starttime,
       max(starttime) FILTER (stoptime IS NOT NULL) AS last_starttime
FROM typed_payloads
GROUP BY ALL
