"""Boundary tests for every published label threshold, using hand-calculated expected values."""

from datetime import datetime, time, timedelta

from spokehouse.operators import bikes, durations, flows, ridership, routes, stations
from spokehouse.operators.facts import build_trip_facts, filter_valid_trips
from tests.comparing import collect_by_key, rows_of
from tests.samples import AS_OF, make_repeated_records_df, record

# The reporting date is a Monday, so one day earlier is a Sunday.
SUNDAY = 1


def make_ride(days_ago=0, hour=11, **overrides):
    return record(
        datetime.combine(AS_OF - timedelta(days_ago), time(hour)), **overrides
    )


def in_months(count):
    """Return one Monday trip for each of the last ``count`` months."""
    return [(1, make_ride(7 * round(30.4 * month / 7))) for month in range(count)]


def assert_cases(spark, model, case_id_column, key_column, cases):
    """Run all cases through ``model`` in one DataFrame and assert their expected column values.

    Each case pairs a list of ``(count, record)`` tuples with a dict of expected values. The case
    index is written to ``case_id_column`` in the input and looked up by ``key_column`` in the output.
    """
    trips = [
        (n, row | {case_id_column: str(case_id)})
        for case_id, (inputs, _) in enumerate(cases)
        for n, row in inputs
    ]
    rows = collect_by_key(model(make_repeated_records_df(spark, *trips)), key_column)
    actual = [
        {name: rows[str(case_id)][name] for name in expected}
        for case_id, (_, expected) in enumerate(cases)
    ]
    assert actual == [expected for _, expected in cases]


def sides(column, make_trips, labels):
    return [
        (make_trips(value), {column: label})
        for boundaries, label in labels.items()
        for value in boundaries
    ]


def so_many(count):
    return [(count, make_ride())]


def idle_for(days):
    return [(1, make_ride(days))]


def test_trip_labels(spark):
    freshness_labels = {
        (7,): "Recent (Last 7 Days)",
        (8, 30): "Current (Last 30 Days)",
        (31, 90): "Recent Historical (Last 90 Days)",
        (91,): "Historical",
    }
    age_groups = {
        (17,): "Under 18",
        (18, 25): "18-25",
        (26, 35): "26-35",
        (36, 50): "36-50",
        (51, 65): "51-65",
        (66,): "65+",
    }
    operational_values = {
        (7, 9): "Morning Peak Quality",
        (17, 19): "Evening Peak Quality",
        (6, 10, 16, 20): "Standard Record",
    }
    weekday_profiles = {
        (299,): "Quick Ride",
        (300, 1800): "Prime Commute",
        (1801,): "Standard Trip",
    }
    weekend_profiles = {(1800,): "Standard Trip", (1801,): "Weekend Leisure"}

    def vary_field(name, **overrides):
        return lambda value: [(1, make_ride(**{name: value}, **overrides))]

    def make_trips_with_age(age):
        return [(1, make_ride(birth_year=2026 - age))]

    cases = [
        *sides("data_freshness", idle_for, freshness_labels),
        *sides("age_group", make_trips_with_age, age_groups),
        *sides("age", make_trips_with_age, {(0,): 0, (126,): 126, (-1, 127): 35}),
        *sides("operational_value", vary_field("hour"), operational_values),
        *sides(
            "trip_profile",
            vary_field("hour"),
            {(7, 19): "Prime Commute", (6, 20): "Standard Trip"},
        ),
        *sides("trip_profile", vary_field("seconds"), weekday_profiles),
        *sides(
            "trip_profile",
            vary_field("seconds", days_ago=SUNDAY, hour=22),
            weekend_profiles,
        ),
    ]
    assert_cases(
        spark, lambda df: build_trip_facts(df, AS_OF), "bikeid", "bikeid", cases
    )


def test_station_labels(spark):
    tiers = {
        (1000,): "Tier 5: Niche Station",
        (1001, 2000): "Tier 4: Low Traffic",
        (2001, 5000): "Tier 3: Medium Traffic",
        (5001, 10_000): "Tier 2: High Traffic",
        (10_001,): "Tier 1: Super Station",
    }
    recency_labels = {
        (-1, 7): "Active This Week",
        (8, 30): "Active This Month",
        (31,): "Dormant Station",
    }
    status_col = "operational_status"
    cases = [
        *sides("performance_tier", so_many, tiers),
        *sides("activity_recency", idle_for, recency_labels),
        (
            [(1, make_ride(46)), (1, make_ride(40))],
            {status_col: "NEW STATION", "operational_days": 6},
        ),
        (
            [(99, make_ride(38)), (99, make_ride(31))],
            {status_col: "REQUIRES ATTENTION"},
        ),
        (
            [(50, make_ride(37)), (51, make_ride(30))],
            {status_col: "HIGH PERFORMANCE", "avg_daily_activities": 50.5},
        ),
        ([(50, make_ride(37)), (50, make_ride(30))], {status_col: "STABLE OPERATION"}),
    ]
    assert_cases(
        spark,
        lambda df: stations.build_station_dimension(df, AS_OF),
        "start_station_id",
        "station_id",
        cases,
    )


def test_route_labels(spark):
    volume_tiers = {
        (10,): "Niche Route (<10)",
        (11, 50): "Small Route (10-50)",
        (51, 100): "Minor Route (50-100)",
        (101, 500): "Medium Route (100-500)",
        (501, 1000): "Major Route (500-1000)",
        (1001,): "Super Route (>1000)",
    }
    significance_labels = {
        (50,): "Minor Connection",
        (51, 100): "Local Route",
        (101, 500): "Key Connection",
        (501, 1000): "Important Corridor",
        (1001,): "Strategic Network Route",
    }
    maturity_labels = {
        (2,): "Emerging (<3 months)",
        (3, 5): "Growing (3-6 months)",
        (6, 11): "Established (6+ months)",
        (12,): "Established (>1 year)",
    }
    profile_col = "route_profile"
    health_col = "route_health_status"
    action_col = "operational_recommendation"
    general = "General Purpose Route"
    no_action = "No action needed"
    add_bikes = "Consider adding more bikes"

    def vary_share_per_1000(**overrides):
        return lambda n: [
            (n, make_ride(**{"usertype": None} | overrides)),
            (1000 - n, make_ride(usertype=None)),
        ]

    def make_trips_for_bikes(count):
        return [(30, make_ride(bikeid=str(bike_id))) for bike_id in range(count)]

    def make_casual_trips(count):
        return [(count, make_ride(usertype="casual"))]

    cases = [
        *sides("route_volume_tier", so_many, volume_tiers),
        *sides("network_significance", so_many, significance_labels),
        *sides("route_maturity", in_months, maturity_labels),
        *sides(profile_col, so_many, {(100,): general, (101,): "Commuters Route"}),
        *sides(
            profile_col,
            vary_share_per_1000(usertype="subscriber"),
            {(700,): general, (701,): "Commuters Route"},
        ),
        *sides(
            profile_col,
            make_casual_trips,
            {(50,): general, (51,): "Tourist/Leisure Route"},
        ),
        *sides(
            profile_col,
            vary_share_per_1000(usertype="Customer"),
            {(600,): general, (601,): "Tourist/Leisure Route"},
        ),
        *sides(
            profile_col,
            vary_share_per_1000(days_ago=SUNDAY),
            {(600,): general, (601,): "Weekend Route"},
        ),
        *sides(
            profile_col,
            vary_share_per_1000(hour=7),
            {(400,): general, (401,): "Commute Corridor"},
        ),
        *sides(
            profile_col,
            vary_share_per_1000(hour=19),
            {(400,): general, (401,): "Commute Corridor"},
        ),
        *sides(
            profile_col,
            lambda hour: [(1, make_ride(hour=hour))],
            {(6, 10, 16, 20): general},
        ),
        *sides(
            health_col, idle_for, {(90,): "Stable", (91, 180): "Declining (3-6 months)"}
        ),
        *sides(health_col, idle_for, {(181,): "Dormant (>6 months)"}),
        *sides(health_col, in_months, {(2, 10): "Stable", (3, 9): "Low Volume"}),
        *sides(health_col, so_many, {(49,): "Stable", (50,): "High Performing"}),
        *sides(
            health_col,
            lambda days: [(50, make_ride(days))],
            {(8,): "Stable", (7,): "High Performing"},
        ),
        *sides(
            action_col,
            vary_share_per_1000(hour=9),
            {(600,): add_bikes, (601,): "Increase morning bike availability"},
        ),
        *sides(
            action_col,
            vary_share_per_1000(hour=17),
            {(600,): add_bikes, (601,): "Increase evening bike availability"},
        ),
        *sides(action_col, so_many, {(100,): no_action, (101,): add_bikes}),
        *sides(action_col, make_trips_for_bikes, {(5,): no_action, (4,): add_bikes}),
        *sides(
            action_col, idle_for, {(90,): no_action, (91,): "Review route viability"}
        ),
        # One active month and one bike score 2.5 points; a recent trip adds 20 and a subscriber majority adds 10.
        *sides("route_efficiency_score", idle_for, {(30,): 33, (31,): 13}),
        *sides("route_efficiency_score", so_many, {(1999,): 33, (2000,): 34}),
        *sides(
            "route_efficiency_score",
            vary_share_per_1000(usertype="Subscriber"),
            {(700,): 23, (701,): 33},
        ),
        (
            [(1, make_ride()), (1, make_ride(365)), (1, make_ride(64 * 365 + 16))],
            {"active_years": 3, "active_months": 1},
        ),
    ]

    def build_route_metrics(records_df):
        return routes.compute_route_metrics(build_trip_facts(records_df, AS_OF), AS_OF)

    assert_cases(
        spark, build_route_metrics, "start_station_id", "start_station_id", cases
    )


def test_bike_labels(spark):
    tiers = {
        (499,): "Underutilized",
        (500, 999): "Low Performance",
        (1000, 2000): "Medium Performance",
        (2001,): "High Performance",
    }
    statuses = {
        (7,): "Active Recently",
        (8, 30): "Active This Month",
        (31, 90): "Active Last Quarter",
        (91,): "Inactive",
    }
    usage_patterns = {
        (2,): "Limited Usage",
        (3, 5): "Seasonal Usage",
        (6,): "Year-round Usage",
    }
    flag_col = "maintenance_flag"
    normal = "Normal Operation"
    profile_col = "bike_profile"

    def make_daily_trips(schedule):
        trips_per_day, days, extra_trips = schedule
        return [
            (trips_per_day + extra_trips * (day == 0), make_ride(day))
            for day in range(days)
        ]

    def make_trips_one_day_apart(seconds):
        return [(1, make_ride(1, seconds=seconds)), (1, make_ride(0, seconds=3600))]

    def make_trips_days_apart(days):
        return [(1, make_ride(days)), (1, make_ride())]

    def make_trips_spanning_year(count):
        return [(1, make_ride(365)), (count - 1, make_ride())]

    cases = [
        *sides("performance_tier", so_many, tiers),
        *sides("current_status", idle_for, statuses),
        *sides("usage_pattern", in_months, usage_patterns),
        *sides(
            flag_col,
            idle_for,
            {
                (30,): normal,
                (31, 90): "Inactive > 30 days",
                (91,): "INACTIVE (>90 days)",
            },
        ),
        *sides(flag_col, so_many, {(100, 500): normal, (101, 499): "Underperforming"}),
        # Total ride time is 1.20 and 1.19 hours out of 24, respectively.
        (
            make_trips_one_day_apart(720),
            {flag_col: normal, "utilization_percentage": 5.0},
        ),
        (
            make_trips_one_day_apart(684),
            {flag_col: "Low Utilization", "utilization_percentage": 4.96},
        ),
        (so_many(1), {"utilization_percentage": None, "efficiency_score": None}),
        *sides("efficiency_score", make_trips_one_day_apart, {(684,): 23, (720,): 24}),
        *sides(
            "efficiency_score",
            lambda days: idle_for(days) + idle_for(days + 1),
            {(30,): 22, (31,): 2},
        ),
        *sides(
            profile_col,
            so_many,
            {(499,): "Standard Bike", (500, 1000): "Reliable Workhorse"},
        ),
        *sides(
            profile_col,
            make_daily_trips,
            {((5, 200, 1),): "Top Performer", ((3, 170, 1),): "Reliable Workhorse"},
        ),
        *sides(
            profile_col, make_daily_trips, {((5, 201, 0), (3, 170, 0)): "Standard Bike"}
        ),
        *sides(
            profile_col,
            make_trips_days_apart,
            {(180,): "Standard Bike", (181,): "Occasional Use"},
        ),
        *sides(
            profile_col,
            make_trips_spanning_year,
            {(100,): "Standard Bike", (99,): "Occasional Use"},
        ),
    ]
    assert_cases(
        spark,
        lambda df: bikes.compute_bike_kpis(filter_valid_trips(df), AS_OF),
        "bikeid",
        "bikeid",
        cases,
    )


def test_duration_kpi_labels(spark):
    volume_categories = {
        (100,): "Niche",
        (101, 500): "Low Volume",
        (501, 1000): "Medium Volume",
        (1001,): "High Volume",
    }
    profiles = {
        (599,): "Quick Trips",
        (600, 1200): "Standard Trips",
        (1201, 2400): "Extended Trips",
        (2401,): "Long Duration",
    }
    weekday_patterns = {
        (299,): "Quick Commute",
        (300, 599, 1201, 1801): "Regular Ride",
        (600, 1200): "Standard Commute",
    }
    buckets = {
        (299,): "0-5 min (Quick Ride)",
        (300, 599): "5-10 min (Short Commute)",
        (600, 899): "10-15 min (Standard Trip)",
        (900, 1199): "15-20 min (Extended Ride)",
        (1200, 1799): "20-30 min (Leisure)",
        (1800, 2699): "30-45 min (Long Ride)",
        (2700, 3599): "45-60 min (Tour)",
        (3600, 7199): "1-2 hours (Extended Tour)",
        (7200,): "2+ hours (Premium Rental)",
    }
    sub_buckets = {
        (179,): "Micro Ride (<3min)",
        (180, 600): "Short Ride (3-10min)",
        (601, 1800): "Standard Ride (10-30min)",
        (1801, 3600): "Long Ride (30-60min)",
        (3601,): "Extended Ride (>60min)",
    }
    weekend_patterns = {(1800,): "Regular Ride", (1801,): "Leisurely Weekend Ride"}

    def vary_duration(**overrides):
        return lambda seconds: [(1, make_ride(seconds=seconds, **overrides))]

    cases = [
        *sides("volume_category", so_many, volume_categories),
        *sides("duration_profile", vary_duration(), profiles),
        *sides("duration_bucket", vary_duration(), buckets),
        *sides("duration_sub_bucket", vary_duration(), sub_buckets),
        *sides("ride_pattern", vary_duration(), weekday_patterns),
        *sides(
            "ride_pattern", vary_duration(usertype="Customer"), {(900,): "Regular Ride"}
        ),
        *sides("ride_pattern", vary_duration(days_ago=SUNDAY), weekend_patterns),
    ]
    # Shift each case five weeks before the previous one so it gets its own month and aggregate row.
    trips = [
        (
            count,
            row
            | {
                name: row[name] - timedelta(weeks=5 * case_id)
                for name in ("starttime", "stoptime")
            },
        )
        for case_id, ([(count, row)], _) in enumerate(cases)
    ]
    kpi_rows = durations.compute_duration_kpis(
        build_trip_facts(make_repeated_records_df(spark, *trips), AS_OF), AS_OF
    ).collect()
    kpi_rows.sort(key=lambda row: row.year_month, reverse=True)
    for row, (_, expected) in zip(kpi_rows, cases, strict=True):
        assert {name: row[name] for name in expected} == expected
    assert [row.time_recency for row in kpi_rows] == ["Current Month"] + [
        "Historical"
    ] * (len(kpi_rows) - 1)
    assert {
        (row.trip_month, row.month_name, row.quarter, row.season) for row in kpi_rows
    } == {
        (1, "January", "Q1", "Winter"),
        (2, "February", "Q1", "Winter"),
        (3, "March", "Q1", "Spring"),
        (4, "April", "Q2", "Spring"),
        (5, "May", "Q2", "Spring"),
        (6, "June", "Q2", "Summer"),
        (7, "July", "Q3", "Summer"),
        (8, "August", "Q3", "Summer"),
        (9, "September", "Q3", "Fall"),
        (10, "October", "Q4", "Fall"),
        (11, "November", "Q4", "Fall"),
        (12, "December", "Q4", "Winter"),
    }


def group_hours_by(df, column):
    hours_by_label = {}
    for hour, label in rows_of(df, "hour_of_day", column):
        hours_by_label.setdefault(label, []).append(hour)
    return hours_by_label


def test_time_of_day_and_traffic_labels(spark):
    counts = [5, 6, 10, 11, 20, 21, 50, 51] + [1] * 16
    records_df = make_repeated_records_df(
        spark, *((count, make_ride(hour=hour)) for hour, count in enumerate(counts))
    )
    facts_df = build_trip_facts(records_df, AS_OF)
    low_traffic_hours = [0, *range(8, 24)]
    hourly_df = flows.compute_hourly_kpis(
        facts_df, stations.build_station_dimension(records_df, AS_OF)
    )
    duration_df = durations.compute_duration_kpis(facts_df, AS_OF)
    rider_df = ridership.compute_rider_kpis(facts_df, AS_OF)
    assert group_hours_by(hourly_df, "activity_level") == {
        "Very Low Activity": low_traffic_hours,
        "Low Activity": [1, 2],
        "Medium Activity": [3, 4],
        "High Activity": [5, 6, 7],
    }
    assert group_hours_by(rider_df, "traffic_intensity") == {
        "Minimal Traffic": low_traffic_hours,
        "Low Traffic": [1, 2],
        "Medium Traffic": [3, 4],
        "High Traffic": [5, 6],
        "Very High Traffic": [7],
    }
    assert group_hours_by(hourly_df, "peak_period") == {
        "Morning Peak": [7, 8, 9],
        "Evening Peak": [17, 18, 19],
        "Off-Peak": [*range(7), *range(10, 17), *range(20, 24)],
    }
    assert group_hours_by(duration_df, "peak_period") == {
        "Morning Peak (7-9 AM)": [7, 8, 9],
        "Lunch Peak (12-2 PM)": [12, 13, 14],
        "Evening Peak (5-7 PM)": [17, 18, 19],
        "Off-Peak": [*range(7), 10, 11, 15, 16, *range(20, 24)],
    }
    assert group_hours_by(duration_df, "hour_segment") == {
        "Late Night (0-5)": [*range(6)],
        "Morning (6-10)": [*range(6, 11)],
        "Afternoon (11-15)": [*range(11, 16)],
        "Evening (16-20)": [*range(16, 21)],
        "Night (21-23)": [21, 22, 23],
    }
    assert group_hours_by(rider_df, "day_segment") == {
        "Night": [*range(6), 21, 22, 23],
        "Morning": [*range(6, 11)],
        "Afternoon": [*range(11, 16)],
        "Evening": [*range(16, 21)],
    }
    assert group_hours_by(rider_df, "peak_period_detail") == {
        "Early Morning Peak (7 AM)": [7],
        "Core Morning Peak (8 AM)": [8],
        "Late Morning Peak (9 AM)": [9],
        "Early Evening Peak (5 PM)": [17],
        "Core Evening Peak (6 PM)": [18],
        "Late Evening Peak (7 PM)": [19],
        "Late Night": [*range(6)],
        "Lunch Peak": [12, 13, 14],
        "Night": [22, 23],
        "Regular Off-Peak": [6, 10, 11, 15, 16, 20, 21],
    }
    assert group_hours_by(rider_df, "usage_pattern") == {
        "Normal Peak Usage": [*range(6, 22)],
        "Normal Off-Peak Usage": [*range(6), 22, 23],
    }
    assert set(rows_of(rider_df, "total_trips", "peak_trips", "off_peak_trips")) == {
        (190, 115, 56)
    }
