-- uses: route_totals
SELECT start_station_id, end_station_id, trip_count, active_months,
       route_maturity, route_volume_tier, network_significance
FROM route_totals
ASOF JOIN (VALUES
    (0, 'Emerging (<3 months)'),
    (3, 'Growing (3-6 months)'),
    (6, 'Established (6+ months)'),
    (12, 'Established (>1 year)')
) AS maturities (least_months, route_maturity) ON active_months >= least_months
ASOF JOIN (VALUES
    (0, 'Niche Route (<10)', 'Minor Connection'),
    (10, 'Small Route (10-50)', 'Minor Connection'),
    (50, 'Minor Route (50-100)', 'Local Route'),
    (100, 'Medium Route (100-500)', 'Key Connection'),
    (500, 'Major Route (500-1000)', 'Important Corridor'),
    (1000, 'Super Route (>1000)', 'Strategic Network Route')
) AS volumes (exceeded, route_volume_tier, network_significance) ON trip_count > exceeded
