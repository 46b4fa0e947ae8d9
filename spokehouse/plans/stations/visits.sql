-- uses: sightings
SELECT *, CAST(visit_time AS DATE) AS visit_date
FROM sightings
WHERE visit_time IS NOT NULL AND other_time IS NOT NULL
