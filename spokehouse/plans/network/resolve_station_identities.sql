-- uses: sightings
WITH RECURSIVE places AS (
    SELECT DISTINCT station_id, (lower(station_name), latitude, longitude) AS place FROM sightings
),
ids AS (
    SELECT station_id, count(*) AS n FROM sightings GROUP BY ALL
),
kin AS (
    SELECT station_id AS origin, station_id FROM ids
    UNION
    SELECT origin, other.station_id
    FROM kin JOIN places USING (station_id) JOIN places AS other USING (place)
)
SELECT origin AS station_id,
       max(n) FILTER (kin.station_id = origin) AS sightings,
       first(kin.station_id ORDER BY n DESC, kin.station_id) AS canonical_id,
       count(*) AS identity_size,
       CAST(sum(n) AS BIGINT) AS identity_sightings
FROM kin JOIN ids USING (station_id)
GROUP BY origin
