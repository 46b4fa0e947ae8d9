"""Tests that compare the graph jobs with small in-memory reference implementations."""

import heapq
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokehouse.operators import network
from spokehouse.operators.facts import filter_valid_trips
from spokehouse.plans.common import read_trips
from spokehouse.plans.network import jobs
from tests.comparing import collect_by_key, rows_of, get_reference_rows
from tests.samples import make_feed_df, record

parametrize_feeds = pytest.mark.parametrize("feeds", ["supplied_dir", "awkward_dir"])


def make_route_trips_df(spark, routes, times=1):
    return filter_valid_trips(
        make_feed_df(spark, [record(route=route) for route in routes] * times)
    )


def durations_by_route(data_dir):
    durations = defaultdict(list)
    for trip in get_reference_rows(data_dir, "trips"):
        durations[trip["start_station_id"], trip["end_station_id"]].append(
            trip["duration_seconds"]
        )
    return durations


def count_one_way_trips(data_dir):
    return {
        (src, dst): len(seconds)
        for (src, dst), seconds in durations_by_route(data_dir).items()
        if src != dst
    }


def reference_pagerank(route_counts):
    stations = sorted({station for route in route_counts for station in route})
    weights = np.zeros((len(stations), len(stations)))
    for (src, dst), count in route_counts.items():
        weights[stations.index(src), stations.index(dst)] = count
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(stations)) - damped_transitions.T,
        np.full(len(stations), 0.15 / len(stations)),
    )
    return pytest.approx(dict(zip(stations, ranks)), rel=1e-5)


@parametrize_feeds
def test_pagerank_matches_linear_system_solution(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    route_counts = count_one_way_trips(data_dir)
    rows_by_station = collect_by_key(
        jobs.station_pagerank(spark, data_dir), "station_id"
    )
    assert {
        station: row.pagerank for station, row in rows_by_station.items()
    } == reference_pagerank(route_counts)
    for station, row in rows_by_station.items():
        assert row.trips_out == sum(
            count for (src, _), count in route_counts.items() if src == station
        )
        assert row.trips_in == sum(
            count for (_, dst), count in route_counts.items() if dst == station
        )


def test_pagerank_converges_on_cycles_chains_and_dangling_nodes(spark):
    cycle = [f"ring{i}" for i in range(25)]
    routes = [
        *pairwise([*cycle, cycle[0]]),
        *pairwise("abcdefg"),
        ("a", cycle[3]),
        ("x", "y"),
        ("y", "x"),
    ]
    ranks_df = network.compute_station_pagerank(make_route_trips_df(spark, routes))
    assert dict(rows_of(ranks_df, "station_id", "pagerank")) == reference_pagerank(
        Counter(routes)
    )


def test_long_chain_forms_single_connected_component(spark):
    chain = [f"{i:03d}" for i in range(150)]
    routes = [
        *pairwise(chain),
        *pairwise(chain),
        *pairwise(reversed(chain)),
        "xy",
        "yx",
        "zz",
    ]
    components_df = network.find_subnetworks(make_route_trips_df(spark, routes))
    assert Counter(rows_of(components_df, "component_id", "component_size")) == {
        ("000", 150): 150,
        ("x", 1): 1,
        ("y", 1): 1,
        ("z", 1): 1,
    }


@parametrize_feeds
def test_travel_times_match_dijkstra(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    durations = durations_by_route(data_dir)
    departures = Counter()
    adjacency = defaultdict(list)
    for (src, dst), seconds in durations.items():
        departures[src] += len(seconds)
        if src != dst and len(seconds) >= 3:
            adjacency[src].append((dst, sorted(seconds)[(len(seconds) - 1) // 2]))
    origin = min(departures, key=lambda station: (-departures[station], station))
    shortest_paths, queue = {}, [(0, 0, origin)]
    while queue:
        cost, hops, station = heapq.heappop(queue)
        if station not in shortest_paths:
            shortest_paths[station] = cost, hops
            for dst, seconds in adjacency[station]:
                heapq.heappush(queue, (cost + seconds, hops + 1, dst))

    stations = sorted({station for route in durations for station in route})
    expected = [
        (station, origin, *shortest_paths.get(station, (None, None)))
        for station in stations
    ]
    assert rows_of(jobs.station_travel_times(spark, data_dir)) == expected


def test_travel_times_have_no_hop_limit(spark):
    chain = [f"{i:02d}" for i in range(19)]
    travel_times_df = network.compute_travel_times(
        make_route_trips_df(spark, list(pairwise(chain)), times=3)
    )
    assert rows_of(travel_times_df) == [
        (station, "00", 600 * hops, hops) for hops, station in enumerate(chain)
    ]


def test_zones_have_high_modularity_and_are_independent_of_partitioning(
    spark, supplied_dir
):
    zones_df = jobs.station_service_zones(spark, supplied_dir)
    zones = dict(rows_of(zones_df, "station_id", "zone_id"))
    total_trips = Counter()
    intra_zone_trips = Counter()
    zone_volumes = Counter()
    for route, count in count_one_way_trips(supplied_dir).items():
        for station, neighbour in (route, route[::-1]):
            total_trips[station] += count
            intra_zone_trips[station] += count * (zones[station] == zones[neighbour])
            zone_volumes[zones[station]] += count

    assert rows_of(zones_df) == sorted(
        (s, zones[s], total_trips[s], intra_zone_trips[s]) for s in total_trips
    )
    assert all(zones[zone] == zone <= station for station, zone in zones.items())
    null_model_share = sum(
        (volume / total_trips.total()) ** 2 for volume in zone_volumes.values()
    )
    assert intra_zone_trips.total() / total_trips.total() - null_model_share >= 0.35
    assert rows_of(
        network.detect_service_zones(read_trips(spark, supplied_dir).repartition(5))
    ) == rows_of(zones_df)


def test_zones_separate_loosely_connected_cliques(spark):
    routes = [*combinations("abcd", 2), *combinations("pqrs", 2)] * 3 + ["dp", "xy"]
    zones = rows_of(
        network.detect_service_zones(make_route_trips_df(spark, routes)),
        "station_id",
        "zone_id",
    )
    assert "".join(zone for _, zone in zones) == "aaaappppxx"
