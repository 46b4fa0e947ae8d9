"""Plan the truck moves that correct each day's station imbalances.

Stations with a surplus are matched to stations with a deficit, first within small grid cells and
then, for the remainder, within progressively larger ones. This keeps moves short without comparing
all pairs of stations. Within a cell, the bikes to pick up and the bikes to drop off are each
numbered from 1, and matching numbers form a move.

Each night has at most one row per station, regardless of trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    isnull,
    lead,
    least,
    lit,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from spokehouse.functions.geo import distance_km, grid_column, grid_row, in_service_area
from spokehouse.functions.rules import case_when
from spokehouse.operators.facts import ROUTE_KEYS, filter_valid_trips
from spokehouse.operators.flows import station_events
from spokehouse.operators.network import station_identities
from spokehouse.sources.workspace import materialize

CELL_SIZES_KM = (0.5, 1.0, 2.0, 4.0, 8.0)
# Reasons an imbalance is left unresolved, other than the default of having no partner station.
UNMATCHED_REASON_RULES = [
    ("latitude IS NULL", "no_position"),
    ("surplus = 0", "dock_limit"),
]


def _normalize_station_id(station_id_col: str) -> Column:
    return upper(trim(station_id_col))


def _with_canonical_station_id(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each normalized ``station_id`` with the station's canonical id."""
    return (
        df.join(identities, "station_id", "left")
        .withColumn("station_id", coalesce("canonical_id", "station_id"))
        .drop("canonical_id")
    )


def _build_station_attributes(
    records: DataFrame, registry: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return each station's dock count, if known, and its registry position or else its most frequent one."""
    observed = records.selectExpr(
        """stack(2, start_station_id, start_latitude, start_longitude,
                    end_station_id, end_latitude, end_longitude) AS (station_id, latitude, longitude)"""
    )
    registered = registry.select(
        _normalize_station_id("station_id").alias("station_id"),
        "latitude",
        "longitude",
        "capacity",
    )
    candidates = (
        observed.groupBy(*observed.columns)
        .count()
        .unionByName(registered, allowMissingColumns=True)
    )
    priority = struct(isnull("count"), "count", "latitude", "longitude")
    return (
        _with_canonical_station_id(candidates, identities)
        .groupBy("station_id")
        .agg(
            F.max(when(in_service_area("latitude", "longitude"), priority)).alias(
                "best"
            ),
            expr("max(IF(capacity > 0, capacity, NULL)) AS docks"),
        )
        .select("station_id", "best.latitude", "best.longitude", "docks")
    )


def compute_nightly_surpluses(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each nonzero ``imbalance`` (arrivals minus departures) per day and station.

    Padded, lowercase and renumbered ids resolve to their canonical station. ``surplus`` is the part
    a truck can correct: capped at the station's dock count, and zero if its position is unknown.
    """
    records = records.withColumns(
        {name: _normalize_station_id(name) for name in ROUTE_KEYS}
    )
    identities = materialize(
        station_identities(records).select("station_id", "canonical_id")
    )
    grouped_events = station_events(filter_valid_trips(records)).groupBy(
        to_date("instant").alias("night"), "station_id"
    )
    return (
        _with_canonical_station_id(
            grouped_events.agg(expr("-sum(change) AS gain")), identities
        )
        .groupBy("night", "station_id")
        .agg(F.sum("gain").alias("imbalance"))
        .filter("imbalance <> 0")
        .join(
            _build_station_attributes(records, registry, identities),
            "station_id",
            "left",
        )
        .withColumn(
            "surplus",
            expr("IF(latitude IS NULL, 0, greatest(least(imbalance, docks), -docks))"),
        )
    )


def _build_grid_cell_key(size_km: float) -> Column:
    return concat_ws(
        ":", grid_row("latitude", size_km), grid_column("longitude", size_km)
    )


def _match_within_cells(stations: DataFrame, level: int, cell_key: Column) -> DataFrame:
    """Match surpluses to deficits within each cell; ``claim_<level>`` holds each station's allocation."""
    running_window = Window.partitionBy("night", "cell").orderBy(
        "latitude", "longitude", "station_id"
    )
    cell_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    supply = expr("sum(greatest(surplus, 0))")
    demand = expr("sum(greatest(-surplus, 0))")
    return (
        stations.withColumn("cell", cell_key)
        .withColumns(
            {
                "spare_so_far": supply.over(running_window),
                "wanted_so_far": demand.over(running_window),
                "movable": least(supply.over(cell_window), demand.over(cell_window)),
            }
        )
        .selectExpr(
            "*",
            "IF(surplus > 0, spare_so_far, wanted_so_far) AS so_far",
            "least(so_far, movable) AS last_bike",
            "greatest(last_bike - (so_far - abs(surplus)), 0) AS bikes",
        )
        .selectExpr(
            *(name for name in stations.columns if name != "surplus"),
            "IF(surplus > 0, surplus - bikes, surplus + bikes) AS surplus",
            f"struct({level} AS level, cell, surplus > 0 AS gives, last_bike, bikes) AS claim_{level}",
        )
    )


def match_stations(
    surpluses: DataFrame, cell_sizes_km: Sequence[float] = CELL_SIZES_KM
) -> DataFrame:
    """Match the output of :func:`compute_nightly_surpluses` until each night's supply or demand runs out.

    ``claims`` holds each station's allocations, and ``surplus`` holds its unmatched remainder.
    """
    cell_keys = [*map(_build_grid_cell_key, cell_sizes_km), lit("city")]
    # Every window below is partitioned by night, so this is the only shuffle.
    stations = surpluses.repartition("night")
    for level, cell_key in enumerate(cell_keys):
        stations = _match_within_cells(stations, level, cell_key)
    claim_cols = [f"claim_{level}" for level in range(len(cell_keys))]
    return stations.withColumn("claims", array(*claim_cols)).drop(*claim_cols)


def unsettled_bikes(matched: DataFrame) -> DataFrame:
    """Return the imbalances left after :func:`build_truck_moves`, with a reason. Gains are positive."""
    return (
        matched.withColumn(
            "bikes",
            expr("aggregate(claims.bikes, 0L, (total, bikes) -> total + bikes)"),
        )
        .withColumn("moved_bikes", expr("IF(imbalance > 0, bikes, -bikes)"))
        .filter("moved_bikes <> imbalance")
        .select(
            expr("night AS activity_date"),
            "station_id",
            "imbalance",
            "moved_bikes",
            expr("imbalance - moved_bikes AS unsettled_bikes"),
            case_when(UNMATCHED_REASON_RULES, "no_partner").alias("reason"),
        )
    )


def build_truck_moves(matched: DataFrame) -> DataFrame:
    """Build station-to-station truck moves from the output of :func:`match_stations`."""
    allocations = matched.selectExpr(
        "night", "struct(station_id, latitude, longitude) AS station", "inline(claims)"
    ).filter("bikes > 0")

    # In descending order, each allocation's last_bike starts a range with one source and one destination.
    descending_window = Window.partitionBy("night", "level", "cell").orderBy(
        desc("last_bike"), "gives"
    )
    return (
        allocations.select(
            "night",
            expr("last(IF(gives, station, NULL), true)")
            .over(descending_window)
            .alias("giver"),
            expr("last(IF(gives, NULL, station), true)")
            .over(descending_window)
            .alias("taker"),
            (
                col("last_bike") - lead("last_bike", default=0).over(descending_window)
            ).alias("bikes"),
        )
        .filter("bikes > 0")
        .select(
            expr("night AS activity_date"),
            expr("giver.station_id AS from_station_id"),
            expr("taker.station_id AS to_station_id"),
            "bikes",
            distance_km(
                "giver.latitude", "giver.longitude", "taker.latitude", "taker.longitude"
            ).alias("distance_km"),
        )
    )
