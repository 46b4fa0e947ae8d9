"""Tests for nightly truck rebalancing plans."""

from collections import Counter

import pytest

from spokehouse.operators.rebalancing import (
    match_stations,
    compute_nightly_surpluses,
    build_truck_moves,
    unsettled_bikes,
)
from spokehouse.plans.demand.jobs import (
    plan_rebalancing_moves,
    unsettled_station_imbalances,
)
from spokehouse.sources.feeds import STATION_REGISTRY, TRIP_RECORDS
from spokehouse.sources.tables import Table
from tests.comparing import rows_of, run_sql, get_reference_rows
from tests.samples import make_feed_df, record


def reference_station_resolver(data_dir):
    """Return a function that maps any station ID to its canonical ID, using union-find."""
    parents = {}

    def find_root(node):
        return find_root(parents[node]) if node in parents else node

    def resolve_station(station_id):
        return find_root(station_id.strip(" ").upper())

    for sighting in get_reference_rows(data_dir, "sightings"):
        location_root = find_root(
            (
                sighting["station_name"].lower(),
                sighting["latitude"],
                sighting["longitude"],
            )
        )
        if location_root != resolve_station(sighting["station_id"]):
            parents[location_root] = resolve_station(sighting["station_id"])
    return resolve_station


@pytest.mark.parametrize("feeds", ["supplied_dir", "awkward_dir"])
def test_moves_are_feasible_and_reconcile_with_station_imbalances(
    spark, request, tmp_path, feeds
):
    data_dir = request.getfixturevalue(feeds)
    resolve, imbalances, capacities, net_moved = (
        reference_station_resolver(data_dir),
        Counter(),
        Counter(),
        Counter(),
    )
    for event in get_reference_rows(data_dir, "station_events"):
        imbalances[event["instant"].date(), resolve(event["station_id"])] -= event[
            "change"
        ]
    for row in run_sql(
        data_dir, "FROM station_registry WHERE capacity > 0"
    ).to_pylist():
        capacities |= {resolve(row["station_id"]): row["capacity"]}

    moves = rows_of(plan_rebalancing_moves(spark, data_dir, output_dir=str(tmp_path)))
    assert len({move[:3] for move in moves}) == len(moves)
    for night, from_station, to_station, bikes, distance in moves:
        assert (
            bikes > 0
            and distance is not None
            and resolve(from_station) != resolve(to_station)
        )
        net_moved[night, resolve(from_station)] += bikes
        net_moved[night, resolve(to_station)] -= bikes
    assert all(
        abs(bikes) <= capacities.get(station, abs(bikes))
        for (_, station), bikes in net_moved.items()
    )
    assert all(0 < bikes / imbalances[key] <= 1 for key, bikes in net_moved.items())

    unsettled = Table(spark, f"{tmp_path}/unsettled_bikes").read().collect()
    assert {
        (row.activity_date, resolve(row.station_id)): row[2:5] for row in unsettled
    } == {
        key: (gain, net_moved[key], gain - net_moved[key])
        for key, gain in imbalances.items()
        if gain != net_moved[key]
    }
    assert rows_of(unsettled_station_imbalances(spark, data_dir)) == sorted(unsettled)
    at_capacity = [row for row in unsettled if row.reason == "dock_limit"]
    assert all(
        abs(row.moved_bikes) == capacities[resolve(row.station_id)]
        for row in at_capacity
    )
    unmatched_signs = {
        (row.activity_date, row.imbalance > 0)
        for row in unsettled
        if row.reason == "no_partner"
    }
    assert len(unmatched_signs) == len({night for night, _ in unmatched_signs})


def test_matching_nearby_stations_first_reduces_total_distance(spark, supplied_dir):
    feed_dfs = (
        feed.read(spark, supplied_dir) for feed in (TRIP_RECORDS, STATION_REGISTRY)
    )
    surpluses_df = compute_nightly_surpluses(*feed_dfs)
    nearby_first_bike_km, city_wide_bike_km = (
        build_truck_moves(matched_df).selectExpr("sum(bikes * distance_km)").first()[0]
        for matched_df in (
            match_stations(surpluses_df),
            match_stations(surpluses_df, cell_sizes_km=[]),
        )
    )
    assert nearby_first_bike_km < 0.9 * city_wide_bike_km


def run_rebalancing_plan(spark, records, **stations):
    registry = [
        {
            "station_id": station_id,
            "latitude": latitude,
            "longitude": -74.0,
            "capacity": capacity,
        }
        for station_id, (latitude, capacity) in stations.items()
    ]
    surpluses_df = compute_nightly_surpluses(
        make_feed_df(spark, records), make_feed_df(spark, registry, "station_registry")
    )
    matched_df = match_stations(surpluses_df)
    moves = rows_of(
        build_truck_moves(matched_df), "from_station_id", "to_station_id", "bikes"
    )
    return moves, rows_of(unsettled_bikes(matched_df).drop("activity_date"))


def test_moves_prefer_nearby_station_over_trip_origin(spark):
    records = [record(route="AB")] * 3 + [record(route="CD")] * 2
    moves, unsettled = run_rebalancing_plan(
        spark, records, A=(40.1, 20), B=(40.9, 20), C=(40.9001, 20), D=(40.1001, 20)
    )
    assert (moves, unsettled) == ([("B", "A", 1), ("B", "C", 2), ("D", "A", 2)], [])


def test_merges_station_aliases_and_reports_unsettled_reasons(spark):
    records = [
        *[record(route="AB")] * 4,
        record(route=("B", " b")),
        record(
            route=("B", "renumbered"),
            start_latitude=40.51,
            end_station_name="Station B",
        ),
        record(route="AX", end_latitude=None),
    ]
    moves, unsettled = run_rebalancing_plan(spark, records, B=(40.51, 3))
    assert moves == [("B", "A", 3)]
    assert unsettled == [
        ("A", -5, -3, -2, "no_partner"),
        ("B", 4, 3, 1, "dock_limit"),
        ("X", 1, 0, 1, "no_position"),
    ]
