"""Tests for counts, averages and ranks on small synthetic datasets, with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from spokehouse.operators import (
    audits,
    bikes,
    duplicates,
    durations,
    flows,
    network,
    positions,
    ridership,
    rides,
    routes,
    stations,
)
from spokehouse.operators.facts import build_trip_facts, filter_valid_trips
from spokehouse.operators.staging import staged_trips
from tests.comparing import collect_by_key, rows_of
from tests.samples import (
    AS_OF,
    to_datetime,
    make_repeated_records_df,
    make_feed_df,
    make_payload,
    raw_row,
    record,
)

MAY_4, MAY_5, MAY_6 = (date(2026, 5, day) for day in (4, 5, 6))


def facts(spark, *rows):
    return build_trip_facts(make_feed_df(spark, rows), AS_OF)


def make_registry_df(spark, *rows):
    columns = ("station_id", "station_name", "latitude", "longitude", "capacity")
    return make_feed_df(
        spark, [dict(zip(columns, row)) for row in rows], "station_registry"
    )


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == expected


@pytest.fixture(scope="module")
def renamed(spark):
    """Trip records where station A is renamed between April and May, with a duplicate and a null bike ID."""
    rows = [
        *[record("2026-04-01 08:00", route=(" A ", "B"), start_station_name="Old")] * 2,
        record("2026-04-01 09:00", start_station_name="Old", usertype="Customer"),
        record("2026-04-03 09:00", start_station_name="Old", usertype="casual"),
        record("2026-05-04 08:00", start_station_name="New", bikeid=None),
        record("2026-05-05 08:00", start_station_name="New", start_latitude=41.01),
    ]
    return make_feed_df(spark, rows)


def test_station_dimension_and_current_variant(renamed):
    dimension_df = stations.build_station_dimension(renamed, AS_OF)
    rows_by_name = collect_by_key(dimension_df, "station_name")
    assert_row_contains(
        rows_by_name["Old"],
        station_id="A",
        total_trip_activities=3,
        active_days_count=2,
        avg_daily_activities=1.5,
        subscriber_activities=1,
        customer_activities=1,
        pct_subscriber=33.33,
        operational_days=2,
        idle_days=73,
    )
    assert_row_contains(
        rows_by_name["New"],
        total_trip_activities=0,
        active_days_count=1,
        pct_subscriber=None,
    )
    current_df = stations.get_current_stations(dimension_df)
    assert rows_of(current_df, "station_name", "variant_count") == [
        ("New", 2),
        ("Station B", 1),
    ]
    daily_df = stations.aggregate_daily_activity(renamed).filter("station_name = 'Old'")
    assert rows_of(daily_df, "activity_date", "activities") == [
        (date(2026, 4, 1), 2),
        (date(2026, 4, 3), 1),
    ]


def test_unique_stations_version_history_and_reconciliation(spark, renamed):
    stations_df = stations.get_unique_stations(renamed)
    assert rows_of(stations_df) == [
        ("A", "Old", 40.5, -74, 5, 5, 0, 3),
        ("B", "Station B", 40.51, -74, 6, 0, 6, 3),
    ]
    assert rows_of(
        stations.build_station_versions(renamed).drop("latitude", "longitude")
    ) == [
        ("A", 1, "Old", date(2026, 4, 1), date(2026, 5, 1), False),
        ("A", 2, "New", date(2026, 5, 1), None, True),
        ("B", 1, "Station B", date(2026, 4, 1), None, True),
    ]
    registry_df = make_registry_df(
        spark, ("A", " OLD ", 40.51, -74.0), ("C", "Closed", 40.0, -74.0)
    )
    reconciled_df = stations.reconcile_stations(stations_df, registry_df)
    assert rows_of(
        reconciled_df,
        "station_id",
        "status",
        "observations",
        "name_differs",
        "offset_km",
    ) == [
        ("A", "matched", 5, False, pytest.approx(1.1132)),
        ("B", "unlisted", 6, None, None),
        ("C", "unused", 0, None, None),
    ]


def test_station_ids_with_shared_locations_resolve_to_one_identity(spark):
    observations = [
        ("1", "Pier"),
        ("2", "PIER"),
        ("2", "Quay"),
        ("3", "Quay"),
        ("4", "Park"),
    ]
    records_df = make_feed_df(
        spark,
        [
            record(route=(station_id, None), start_station_name=name)
            for station_id, name in observations
        ],
    )
    assert rows_of(network.station_identities(records_df)) == [
        ("1", 1, "2", 3, 4),
        ("2", 2, "2", 3, 4),
        ("3", 1, "2", 3, 4),
        ("4", 1, "4", 1, 1),
    ]


def test_start_positions_are_forward_filled_and_trip_ends_snap_within_radius(spark):
    latitudes = {
        "07:00": 0.0,
        "08:00": 40.2,
        "09:00": None,
        "10:00": 40.3,
        "11:00": -74.0,
    }
    records_df = make_feed_df(
        spark,
        [
            record(f"2026-05-04 {time}", start_latitude=lat)
            for time, lat in latitudes.items()
        ],
    )
    assert rows_of(
        positions.repaired_start_positions(records_df), "starttime", "repaired_latitude"
    ) == [
        (to_datetime("2026-05-04 07:00"), None),
        (to_datetime("2026-05-04 09:00"), 40.2),
        (to_datetime("2026-05-04 11:00"), 40.3),
    ]
    dockless_df = make_feed_df(
        spark,
        [
            record(route=("A", None), end_latitude=lat)
            for lat in (40.4977, 40.4978, 40.502)
        ],
    )
    registry_df = make_registry_df(
        spark, ("south", "", 40.5, -74.0), ("north", "", 40.503, -74.0)
    )
    assert rows_of(
        positions.snap_trip_ends(dockless_df, registry_df),
        "end_latitude",
        "station_id",
        "distance_km",
    ) == [
        (40.4977, None, None),
        (40.4978, "south", pytest.approx(0.244904)),
        (40.502, "north", pytest.approx(0.11132)),
    ]


def test_hourly_flows_rebalancing_and_peak_concurrency(spark):
    trips_df = facts(
        spark,
        record("2026-05-04 08:00"),
        record("2026-05-04 08:05", usertype=None),
        record("2026-05-04 08:55", route="BA"),
        record("2026-05-04 23:55", route="BA"),
    )
    assert rows_of(flows.with_activity_level(flows.hourly_departures(trips_df)))[0][
        2:5
    ] == (2, 1, 1)
    net_flow_df = (
        flows.compute_hourly_net_flow(trips_df)
        .filter("station_id = 'A'")
        .drop("station_id")
    )
    assert rows_of(net_flow_df) == [
        (to_datetime("2026-05-04 08:00"), 2, 0, 2),
        (to_datetime("2026-05-04 09:00"), 0, 1, -1),
        (to_datetime("2026-05-05"), 0, 1, -1),
    ]
    registry_df = make_registry_df(
        spark, ("A", "", None, None, 2), ("B", "", None, None, 1)
    )
    assert rows_of(flows.compute_rebalancing_need(trips_df, registry_df)) == [
        ("A", MAY_4, 2, 0, 1, 2, False),
        ("A", MAY_5, 0, 1, -1, 2, False),
        ("B", MAY_4, 0, 2, 0, 1, True),
    ]
    assert rows_of(flows.compute_peak_concurrency(trips_df)) == [
        (MAY_4, 2, to_datetime("2026-05-04 08:05"), 0),
        (MAY_5, 1, to_datetime("2026-05-05"), 1),
    ]


def test_daily_trends_and_spike_detection(spark):
    def make_departures(station_id, count, days_ago):
        return count, record(
            to_datetime("2026-05-04 08:00") - timedelta(days_ago),
            route=(station_id, "Z"),
        )

    history = {
        "spike": {364: 2, 28: 13, 27: 4, 6: 1, 0: 10},
        "usual": {28: 16, 0: 12},
        "few": {29: 1, 0: 9},
        "new": {27: 1, 0: 50},
    }
    departures = (
        make_departures(station_id, count, days_ago)
        for station_id, counts in history.items()
        for days_ago, count in counts.items()
    )
    trips_df = make_repeated_records_df(spark, *departures)
    trends_df = (
        flows.compute_daily_trends(filter_valid_trips(trips_df))
        .filter(f"activity_date = '{MAY_4}'")
        .drop("activity_date")
    )
    assert rows_of(trends_df) == [
        ("few", 9, 9, 9, None, False),
        ("new", 50, 50, 51, None, False),
        ("spike", 10, 11, 15, 2, True),
        ("usual", 12, 12, 12, None, False),
    ]


def test_grid_flows_count_dockless_rides(spark):
    rows = [
        record(seconds=200, route=("A", None)),
        *(record(seconds=seconds) for seconds in (59, 100, 300)),
    ]
    grid_df = flows.aggregate_grid_flows(
        make_feed_df(spark, [*rows, record(end_latitude=40.49)]), cells_per_degree=2
    )
    assert rows_of(grid_df) == [
        (81, -148, 80, -148, 1, 0, 600, 25),
        (81, -148, 81, -148, 3, 1, 200, 75),
    ]


def test_route_kpis_and_top_routes(spark):
    rows = [
        record("2026-05-02 18:00", usertype="casual", gender=2, bikeid="8"),
        record(bikeid=None),
        record(),
        *(record(route=route) for route in ("AC", "CB", "AA")),
    ]
    dimension_df = stations.build_station_dimension(make_feed_df(spark, rows), AS_OF)
    kpis_df = routes.compute_route_kpis(facts(spark, *rows), dimension_df, AS_OF)
    rank_columns = ("overall_rank", "rank_from_start_station", "rank_to_end_station")
    assert rows_of(kpis_df, "start_station_id", "end_station_name", *rank_columns) == [
        ("A", "Station B", 1, 1, 1),
        ("A", "Station C", 2, 2, 1),
        ("C", "Station B", 2, 1, 2),
    ]
    assert_row_contains(
        kpis_df.filter("overall_rank = 1").first(),
        trip_count=3,
        unique_bikes_used=2,
        morning_peak_trips=2,
        evening_peak_trips=1,
        weekend_trips=1,
        pct_subscriber=66.67,
        pct_customer=33.33,
        male_riders=2,
        pct_female=33.33,
        first_trip_date=to_datetime("2026-05-02 18:00"),
        last_trip_date=to_datetime("2026-05-04 08:00"),
    )
    assert rows_of(routes.get_top_routes_per_year(facts(spark, *rows), 1)) == [
        (2026, "A", "B", 3, 1)
    ]


def test_route_durations_and_outliers(spark):
    seconds = [600] * 17 + [449, 450, 750, 751]
    trips_df = filter_valid_trips(
        make_feed_df(
            spark,
            [*(record(seconds=s) for s in seconds), record(route="BA", seconds=90)],
        )
    )
    assert rows_of(routes.compute_duration_stats(trips_df)) == [
        ("A", "B", 21, 600, 600, 600, 1, 90, 20),
        ("B", "A", 1, 90, 90, 90, 21, 600, -20),
    ]
    outliers_df = routes.find_duration_outliers(trips_df)
    assert rows_of(outliers_df, "duration_seconds", "direction") == [
        (449, "fast"),
        (751, "slow"),
    ]


def test_duration_kpis_and_bands(spark):
    rows = [
        record(seconds=610),
        record(seconds=701, route="CB", birth_year=2001),
        record(seconds=900),
    ]
    kpis_by_count = collect_by_key(
        durations.compute_duration_kpis(facts(spark, *rows), AS_OF), "trip_count"
    )
    assert_row_contains(
        kpis_by_count[2],
        unique_start_stations=2,
        unique_end_stations=1,
        avg_rider_age=30.5,
        avg_duration_minutes=10.93,
        min_duration_minutes=10.17,
        max_duration_minutes=11.68,
        pct_of_total_trips=66.667,
        avg_duration_per_station=5.47,
    )
    assert_row_contains(
        kpis_by_count[1],
        bucket_popularity_rank=1,
        user_type_rank=2,
        seasonal_rank=2,
        monthly_rank=2,
    )
    boundary_trips_df = facts(
        spark,
        *(
            record(seconds=seconds)
            for seconds in (899, 900, 1799, 1800, 3600, 3601, 60, 61)
        ),
    )
    assert rows_of(durations.summarize_duration_bands(boundary_trips_df)) == [
        ("15-30 min", 2, 25, 36),
        ("30-60 min", 2, 25, 36),
        ("<15 min", 3, 37.5, 36),
        (">60 min", 1, 12.5, 36),
    ]


@pytest.mark.parametrize("by_sets", [True, False])
def test_rider_kpis_count_distinct_non_null_ids_per_minute(spark, by_sets):
    duplicate_rows = [
        record(bikeid=bike_id) for bike_id in ("7", "7 ", "", "a", "A", None)
    ] * 2
    trips_df = facts(
        spark,
        *duplicate_rows,
        record(route=("", "B")),
        record("2026-05-04 09:00", bikeid=None),
    )
    columns = (
        "hourly_trips",
        "unique_bikes_used",
        "unique_start_stations",
        "unique_end_stations",
    )
    kpis_df = ridership.compute_rider_kpis(trips_df, AS_OF, by_sets).select(*columns)
    assert rows_of(kpis_df) == [(1, 0, 1, 1), (13, 5, 2, 1)]
    assert {dtype for _, dtype in kpis_df.dtypes} == {"bigint"}
    assert ridership.compute_rider_kpis(facts(spark), AS_OF, by_sets).collect() == []


def test_rider_kpis_monthly_rollup_and_cube_totals(spark):
    trips_df = facts(
        spark,
        record("2026-05-04 08:00:01", 299, birth_year=2006, bikeid=None),
        record("2026-05-04 08:00:02", 300, birth_year=1996, route="CB"),
        record("2026-05-04 08:00:59", 900, birth_year=1986, bikeid="8"),
        record("2026-05-09 08:30:00", 1800),
        record("2026-05-09 22:30:00", 1801, usertype="Customer", gender=3),
    )
    kpis_by_duration = collect_by_key(
        ridership.compute_rider_kpis(trips_df, AS_OF), "hourly_min_duration"
    )
    assert_row_contains(
        kpis_by_duration[299],
        hourly_trips=3,
        unique_bikes_used=2,
        unique_start_stations=2,
        unique_end_stations=1,
        hourly_avg_duration=499.67,
        hourly_avg_age=30,
        age_std_dev=10,
        quick_rides=1,
        short_rides=2,
        medium_rides=1,
        long_rides=0,
        pct_of_user_total=75,
        trips_per_bike_per_hour=1.5,
        usage_pattern="High Peak Usage",
        day_type="Weekday",
        gender_text="Male",
    )
    assert_row_contains(
        kpis_by_duration[1800],
        medium_rides=1,
        long_rides=0,
        age_std_dev=None,
        day_type="Weekend",
    )
    assert_row_contains(
        kpis_by_duration[1801],
        medium_rides=0,
        long_rides=1,
        gender=0,
        gender_text="Not Specified",
    )
    assert_row_contains(
        collect_by_key(ridership.compute_monthly_rider_kpis(trips_df), "usertype")[
            "Subscriber"
        ],
        total_trips=4,
        total_bikes_used=3,
        overall_avg_duration=1149.84,
        overall_avg_age=33,
        pct_peak_trips=100,
        active_days=2,
        active_hours=1,
    )
    assert rows_of(ridership.trips_by_time_of_day(trips_df)) == [
        ("Customer", "Night", 1, 1, 1801),
        ("Subscriber", "Morning", 4, 4, 824.75),
    ]
    totals_df = ridership.build_ridership_cube(trips_df).filter(
        "trip_year = 'All' AND gender_category = 'All'"
    )
    assert rows_of(
        totals_df.filter("usertype = 'All'").drop(
            "trip_year", "gender_category", "usertype"
        )
    ) == [
        ("All", 5, 1020, 2, 2),
        ("Weekday", 3, 1499 / 3, 2, 2),
        ("Weekend", 2, 1800.5, 1, 1),
    ]


def test_bike_kpis_and_monthly_turnover(spark):
    trips_df = facts(
        spark,
        record("2026-02-27 08:00", 600),
        record("2026-02-27 09:00", 1200, route="CB", usertype="Customer"),
        record("2026-03-01 08:00", 1800),
        record("2026-03-01 08:00", 7200, bikeid="8"),
        record("2026-05-01 08:00", 60, bikeid="8"),
    )
    assert_row_contains(
        collect_by_key(bikes.compute_bike_kpis(trips_df, AS_OF), "bikeid")["7"],
        total_trips=3,
        total_hours_in_use=1,
        avg_trips_per_day=1.5,
        avg_hours_per_day=0.5,
        avg_trip_duration_minutes=22.5,
        active_days=2,
        active_months=2,
        operational_days=2,
        utilization_percentage=2.08,
        overall_pct_subscriber=66.67,
        max_daily_stations_used=2,
        avg_daily_stations_used=1.5,
        first_activity_month="February",
        recent_month_name="March",
        rank_by_trips=1,
        rank_by_hours=2,
        rank_by_daily_usage=1,
    )
    assert [row[1:] for row in rows_of(bikes.compute_monthly_turnover(trips_df))] == [
        (1, 1, 0, 0, 0),
        (2, 1, 1, 0, 0),
        (0, 0, 0, 0, 2),
        (1, 0, 0, 1, 0),
    ]


def test_detects_overlaps_idle_periods_relocations_and_false_starts(spark):
    records_df = make_feed_df(
        spark,
        [
            record("2026-05-04 08:00"),
            record("2026-05-04 08:08", route="BC"),
            *(
                record(f"2026-05-11 08:{minute}", 119, route="DD")
                for minute in (18, 20, 22)
            ),
            record("2026-05-18 08:23:58", 120, route="DD"),
            *(record(f"2026-05-18 09:{minute}", 60, route="DD") for minute in (10, 59)),
        ],
    )
    overlaps_df = rides.find_overlapping_rides(records_df)
    assert rows_of(overlaps_df, "starttime", "overlap_seconds") == [
        (to_datetime("2026-05-04 08:08"), 120)
    ]
    assert rows_of(
        rides.find_idle_periods(records_df, AS_OF),
        "station_id",
        "idle_hours",
        "still_idle",
    ) == [
        ("C", 168, False),
        ("D", 662, True),
    ]
    assert rows_of(rides.relocations(records_df)) == [
        ("C", "D", 1, 1, 604_800, to_datetime("2026-05-11 08:18"))
    ]
    assert rows_of(rides.find_false_start_runs(records_df)) == [
        (
            "7",
            1,
            3,
            "D",
            to_datetime("2026-05-11 08:18"),
            to_datetime("2026-05-11 08:23:59"),
            to_datetime("2026-05-18 08:23:58"),
        ),
    ]


def test_midnight_inventory_counts_bike_from_arrival_to_departure_for_up_to_30_days(
    spark,
):
    rows = [
        record("2026-05-03 23:50"),
        record("2026-05-06 00:00", route=("C", None)),
        *[record("2026-05-04 12:00", bikeid="8")] * 2,
        record("2026-05-04 12:00", bikeid="0"),
        record("2026-06-14 12:00", route=(None, "C"), bikeid="9"),
    ]
    registry_df = make_registry_df(spark, ("B", "", None, None, 1))
    inventory = rows_of(
        rides.compute_midnight_inventory(make_feed_df(spark, rows), registry_df, AS_OF)
    )
    assert inventory[:3] == [
        ("B", MAY_4, 1, 1, 1, 0),
        ("B", MAY_5, 2, 1, 1, 0),
        ("B", MAY_6, 1, 0, 1, 0),
    ]
    assert inventory[30:] == [
        ("B", date(2026, 6, 3), 1, 0, 1, 0),
        ("C", AS_OF, 1, 0, None, None),
    ]


def test_duplicate_trip_ids_orphan_stations_and_field_profile(spark):
    duplicate_overrides = [{}, {"load_id": "again"}, {"filename": "copy.csv"}]
    rows = [
        record(file_row_number=n, **overrides)
        for n, variant in enumerate(duplicate_overrides)
        for overrides in ({}, variant)
    ]
    records_df = make_feed_df(
        spark,
        [
            *rows,
            record(route="AX", end_latitude=0.0, usertype=" "),
            record(usertype=None),
        ],
    )
    trips_df = filter_valid_trips(records_df)
    assert rows_of(
        duplicates.find_duplicate_trip_ids(trips_df),
        "cause",
        "copies",
        "files",
        "loads",
    ) == [
        ("copied_file", 2, 2, 1),
        ("reloaded_file", 2, 1, 2),
        ("repeated_row", 2, 1, 1),
    ]
    orphans_df = audits.find_orphan_stations(trips_df, stations.visits(records_df))
    assert rows_of(orphans_df, "side", "station_id", "trip_count") == [("end", "X", 1)]
    profile_df = audits.profile_fields(records_df).filter("column_name = 'usertype'")
    assert rows_of(profile_df) == [(2026, "usertype", 8, 1, 1, 2, "Subscriber", 6)]


def test_raw_file_layout_load_and_quality_audits(spark):
    ambiguous_payload = make_payload(
        stoptime="2023-01-01 08:00:00", start_station_id="2023-01-01 08:10:00"
    )
    payloads = {1: make_payload(), 2: make_payload(), 5: ambiguous_payload, 7: None}
    modified_time = to_datetime("2026-05-31 23:00")
    rows = [
        raw_row(
            payload,
            filename="2023.csv",
            file_row_number=row_number,
            file_modified_time=modified_time,
        )
        for row_number, payload in payloads.items()
    ]
    other_payloads = [
        make_payload(),
        make_payload(end_station_id="", col5="Pier"),
        make_payload(seconds=-1),
    ]
    raw_df = make_feed_df(
        spark,
        [*rows, rows[0], *map(raw_row, other_payloads), raw_row("[]", filename="x")],
        "raw_trips",
    )
    assert rows_of(audits.audit_file_layouts(raw_df)) == [
        ("2023.csv", 5, "shifted", 1, "plain", 4, True, 3),
        ("rides.csv", 3, "plain", 3, "plain", 3, False, 0),
        ("x", 1, "plain", 0, "unknown", 0, True, 0),
    ]
    assert rows_of(audits.summarize_file_loads(raw_df))[0][2:] == (
        1,
        to_datetime("2026-06-01"),
        3600,
        5,
        1,
        1,
        3,
        2,
        2,
    )
    assert rows_of(audits.summarize_quality_by_file(staged_trips(raw_df, AS_OF)))[
        1
    ] == ("rides.csv", 3, 1, 1, 1, 33.33)
