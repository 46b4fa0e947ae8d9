-- The names that each hour of the day goes by.
SELECT CAST(unnest(generate_series(first_hour, last_hour)) AS INT) AS hour_of_day,
       day_segment, hour_segment, peak_period, peak_period_detail
FROM (VALUES
    (0, 5, 'Night', 'Late Night (0-5)', 'Off-Peak', 'Late Night'),
    (6, 6, 'Morning', 'Morning (6-10)', 'Off-Peak', 'Regular Off-Peak'),
    (7, 7, 'Morning', 'Morning (6-10)', 'Morning Peak (7-9 AM)', 'Early Morning Peak (7 AM)'),
    (8, 8, 'Morning', 'Morning (6-10)', 'Morning Peak (7-9 AM)', 'Core Morning Peak (8 AM)'),
    (9, 9, 'Morning', 'Morning (6-10)', 'Morning Peak (7-9 AM)', 'Late Morning Peak (9 AM)'),
    (10, 10, 'Morning', 'Morning (6-10)', 'Off-Peak', 'Regular Off-Peak'),
    (11, 11, 'Afternoon', 'Afternoon (11-15)', 'Off-Peak', 'Regular Off-Peak'),
    (12, 14, 'Afternoon', 'Afternoon (11-15)', 'Lunch Peak (12-2 PM)', 'Lunch Peak'),
    (15, 15, 'Afternoon', 'Afternoon (11-15)', 'Off-Peak', 'Regular Off-Peak'),
    (16, 16, 'Evening', 'Evening (16-20)', 'Off-Peak', 'Regular Off-Peak'),
    (17, 17, 'Evening', 'Evening (16-20)', 'Evening Peak (5-7 PM)', 'Early Evening Peak (5 PM)'),
    (18, 18, 'Evening', 'Evening (16-20)', 'Evening Peak (5-7 PM)', 'Core Evening Peak (6 PM)'),
    (19, 19, 'Evening', 'Evening (16-20)', 'Evening Peak (5-7 PM)', 'Late Evening Peak (7 PM)'),
    (20, 20, 'Evening', 'Evening (16-20)', 'Off-Peak', 'Regular Off-Peak'),
    (21, 21, 'Night', 'Night (21-23)', 'Off-Peak', 'Regular Off-Peak'),
    (22, 23, 'Night', 'Night (21-23)', 'Off-Peak', 'Night')
) AS spans (first_hour, last_hour, day_segment, hour_segment, peak_period, peak_period_detail)
