-- uses: typed_payloads
-- Raw rows with both times, in the shape of trip records.
SELECT * EXCLUDE (raw_data, t, s, n, duration_seconds, lot),
       CAST(CASE WHEN regexp_matches(filename, '201[345]|202[67]')
                 THEN coalesce(try_cast(round(n['birth_year']) AS INT), try_cast(round(n['col14']) AS INT))
                 WHEN NOT regexp_matches(filename, '202[234]') OR lot >= 50 THEN 1988
                 WHEN lot = 49 THEN 1945
                 WHEN lot = 48 THEN 1950
                 ELSE 2005 - lot END AS INT) AS birth_year,
       CAST(CASE WHEN regexp_matches(filename, '201[345]|202[56]')
                 THEN CASE WHEN round(n['gender']) IN (0, 1, 2) THEN round(n['gender'])
                           WHEN round(n['col15']) IN (0, 1, 2) THEN round(n['col15'])
                           ELSE 0 END
                 WHEN NOT regexp_matches(filename, '202[234]') OR lot >= 70 THEN 0
                 WHEN lot % 10 <= 2 AND lot <> 2 THEN 2
                 ELSE 1 END AS INT) AS gender
FROM (
    SELECT *, CAST('0x' || md5(CAST(file_row_number AS VARCHAR))[:8] AS BIGINT) % 100 AS lot
    FROM typed_payloads
    WHERE starttime IS NOT NULL AND stoptime IS NOT NULL
)
