-- uses: route_totals
SELECT start_station_id, end_station_id, trip_count,
       (20000 * subscriber_trips + trip_count) // (2 * trip_count) / 100 AS pct_subscriber,
       (20000 * customer_trips + trip_count) // (2 * trip_count) / 100 AS pct_customer,
       (20000 * morning_peak_trips + trip_count) // (2 * trip_count) / 100 AS pct_morning_peak,
       (20000 * evening_peak_trips + trip_count) // (2 * trip_count) / 100 AS pct_evening_peak,
       (20000 * weekend_trips + trip_count) // (2 * trip_count) / 100 AS pct_weekend,
       (20000 * male_riders + trip_count) // (2 * trip_count) / 100 AS pct_male,
       (20000 * female_riders + trip_count) // (2 * trip_count) / 100 AS pct_female,
       CASE WHEN trip_count > 100 AND pct_subscriber > 70 THEN 'Commuters Route'
            WHEN trip_count > 50 AND pct_customer > 60 THEN 'Tourist/Leisure Route'
            WHEN pct_weekend > 60 THEN 'Weekend Route'
            WHEN greatest(pct_morning_peak, pct_evening_peak) > 40 THEN 'Commute Corridor'
            ELSE 'General Purpose Route' END AS route_profile
FROM route_totals
