"""Graph analytics on the station network, with stations as nodes and trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lower

from spokehouse.operators import graphs
from spokehouse.operators.facts import ROUTE_KEYS, filter_one_way_trips
from spokehouse.operators.ranking import with_percentiles
from spokehouse.operators.stations import sightings
from spokehouse.sources.workspace import materialize

# Station pairs with fewer trips than this are treated as noise.
MIN_REGULAR_TRIPS = 3


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    return materialize(
        trips.groupBy(*ROUTE_KEYS).count().toDF("source", "target", "weight")
    )


def _extract_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, source, target) AS node").distinct()


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        graphs.symmetrize_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute PageRank over one-way trips to measure how strongly each station attracts bikes."""
    edges = _build_trip_edges(filter_one_way_trips(trips))
    stations = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, came, left)"
        )
        .groupBy("node")
        .agg(F.sum("came").alias("trips_in"), F.sum("left").alias("trips_out"))
    )
    ranks = graphs.pagerank(stations.select("node"), edges)
    return ranks.join(stations, "node").withColumnRenamed("node", "station_id")


def find_subnetworks(trips: DataFrame, min_trips: int = MIN_REGULAR_TRIPS) -> DataFrame:
    """Assign each station to a connected component.

    Two stations are linked if they have at least ``min_trips`` trips across both directions.
    """
    edges = _build_trip_edges(trips)
    links = materialize(
        _to_undirected(edges).filter(f"source <> target AND weight >= {min_trips}")
    )
    link_counts = links.groupBy(expr("source AS node")).count()
    return (
        graphs.find_connected_components(
            _extract_nodes(edges), links.filter("source < target")
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "node AS station_id",
            "group AS component_id",
            "group_size AS component_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def compute_travel_times(
    trips: DataFrame, min_trips: int = MIN_REGULAR_TRIPS
) -> DataFrame:
    """Compute the shortest travel time from the station with the most departures to every station.

    Only routes with at least ``min_trips`` trips are used, each weighted by its median duration.
    """
    histogram = trips.groupBy(*ROUTE_KEYS, "duration_seconds").count()
    edges = materialize(
        with_percentiles(histogram, ROUTE_KEYS, "duration_seconds", {"cost": 50})
        .groupBy(*ROUTE_KEYS, "cost")
        .agg(F.sum("count"))
        .toDF("source", "target", "cost", "weight")
    )
    origin = materialize(
        edges.groupBy(expr("source AS node"))
        .agg(F.sum("weight").alias("departures"))
        .orderBy(desc("departures"), "node")
        .limit(1)
    )
    stations = _extract_nodes(edges)
    eligible_edges = edges.filter(f"source <> target AND weight >= {min_trips}")
    return stations.join(
        graphs.find_shortest_paths(origin, stations, eligible_edges), "node", "left"
    ).select(
        expr("node AS station_id"),
        origin.agg(F.min("node")).scalar().alias("origin_id"),
        expr("cost AS travel_seconds"),
        expr("hops AS legs"),
    )


def detect_service_zones(trips: DataFrame) -> DataFrame:
    """Cluster stations into zones by community detection over one-way trips.

    Each zone is identified by its minimum station id.
    """
    edges = materialize(
        _to_undirected(
            filter_one_way_trips(trips)
            .groupBy(*ROUTE_KEYS)
            .count()
            .toDF("source", "target", "weight")
        )
    )
    zones = graphs.detect_communities(_extract_nodes(edges), edges)
    return (
        edges.join(zones.selectExpr("node AS source", "group AS zone_id"), "source")
        .join(zones.selectExpr("node AS target", "group AS other_zone"), "target")
        .groupBy(expr("source AS station_id"), "zone_id")
        .agg(
            F.sum("weight").alias("trips_total"),
            expr("sum(IF(zone_id = other_zone, weight, 0)) AS trips_in_zone"),
        )
    )


def station_identities(records: DataFrame) -> DataFrame:
    """Resolve every station id to a canonical id, the most frequently observed of its matches.

    Ids match, transitively, when they share a case-insensitive name and exact coordinates.
    """
    match_keys = ["place_name", "latitude", "longitude"]
    observation_counts = materialize(
        sightings(records)
        .withColumn("place_name", lower("station_name"))
        .groupBy(expr("station_id AS node"), *match_keys)
        .count()
    )
    # Linking each id to the minimum id for its match keys connects them without generating all pairs.
    min_ids = observation_counts.groupBy(*match_keys).agg(F.min("node").alias("target"))
    links = (
        observation_counts.join(min_ids, match_keys)
        .filter("node <> target")
        .selectExpr("node AS source", "target")
    )
    id_counts = observation_counts.groupBy("node").agg(
        F.sum("count").alias("sightings")
    )
    members = graphs.find_connected_components(
        id_counts, materialize(links.distinct())
    ).join(id_counts, "node")
    canonical_ids = members.groupBy("group").agg(
        expr("min(struct(-sightings, node)).node AS canonical_id"),
        F.sum("sightings").alias("identity_sightings"),
    )
    return members.join(canonical_ids, "group").selectExpr(
        "node AS station_id",
        "sightings",
        "canonical_id",
        "group_size AS identity_size",
        "identity_sightings",
    )
