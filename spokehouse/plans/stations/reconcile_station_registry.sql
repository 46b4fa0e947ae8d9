-- uses: unique_station_list
SELECT station_id,
       CASE WHEN listed.station_id IS NULL THEN 'unlisted'
            WHEN seen.station_id IS NULL THEN 'unused'
            ELSE 'matched' END AS status,
       seen.station_name AS observed_name,
       listed.station_name AS registry_name,
       coalesce(seen.observations, 0) AS observations,
       lower(seen.station_name) <> lower(trim(listed.station_name, ' ')) AS name_differs,
       sqrt((111.32 * (seen.latitude - listed.latitude)) ** 2
            + (85 * (seen.longitude - listed.longitude)) ** 2) AS offset_km
FROM unique_station_list AS seen FULL JOIN station_registry AS listed USING (station_id)
