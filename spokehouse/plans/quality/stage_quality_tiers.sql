-- uses: stage_trips
SELECT filename,
       count(*) AS staged_rows,
       count(*) FILTER (data_quality_tier = 'High Quality') AS high_quality_rows,
       count(*) FILTER (data_quality_tier = 'Medium Quality') AS medium_quality_rows,
       count(*) FILTER (data_quality_tier = 'Low Quality') AS low_quality_rows,
       (20000 * high_quality_rows + staged_rows) // (2 * staged_rows) / 100 AS pct_high_quality
FROM stage_trips
GROUP BY filename
