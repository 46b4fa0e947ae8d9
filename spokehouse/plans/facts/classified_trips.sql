-- uses: trips
-- Trips with their two classes of duration.
SELECT trips.*, duration_bucket, duration_sub_bucket
FROM trips
ASOF JOIN (VALUES
    (0, '0-5 min (Quick Ride)', 'Micro Ride (<3min)'),
    (180, '0-5 min (Quick Ride)', 'Short Ride (3-10min)'),
    (300, '5-10 min (Short Commute)', 'Short Ride (3-10min)'),
    (600, '10-15 min (Standard Trip)', 'Short Ride (3-10min)'),
    (601, '10-15 min (Standard Trip)', 'Standard Ride (10-30min)'),
    (900, '15-20 min (Extended Ride)', 'Standard Ride (10-30min)'),
    (1200, '20-30 min (Leisure)', 'Standard Ride (10-30min)'),
    (1800, '30-45 min (Long Ride)', 'Standard Ride (10-30min)'),
    (1801, '30-45 min (Long Ride)', 'Long Ride (30-60min)'),
    (2700, '45-60 min (Tour)', 'Long Ride (30-60min)'),
    (3600, '1-2 hours (Extended Tour)', 'Long Ride (30-60min)'),
    (3601, '1-2 hours (Extended Tour)', 'Extended Ride (>60min)'),
    (7200, '2+ hours (Premium Rental)', 'Extended Ride (>60min)')
) AS classes (least_seconds, duration_bucket, duration_sub_bucket) ON duration_seconds >= least_seconds
