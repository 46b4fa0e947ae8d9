-- uses: renamed_lost_rows AS raw_trips, stage_trips
SELECT * REPLACE (load_id.filename AS filename, load_id.id AS load_id), stage_trips.load_id.layout AS best_layout
FROM stage_trips
