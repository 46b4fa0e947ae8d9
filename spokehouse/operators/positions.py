"""Impute invalid coordinates and missing stations in trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence, struct, when

from spokehouse.functions.geo import distance_km, grid_column, grid_row, in_service_area
from spokehouse.operators.sequences import max_preceding, scan_by_key
from spokehouse.sources.feeds import ROW_KEYS

SNAP_RADIUS_KM = 0.25


def repaired_start_positions(records: DataFrame) -> DataFrame:
    """For each row with an invalid start position, return its station's last valid position.

    This as-of join orders valid and invalid rows on one timeline per station and forward-fills the
    latest valid position. The repaired position is null if the station has no valid position yet.
    """
    flagged = records.filter(
        "start_station_id IS NOT NULL AND starttime IS NOT NULL"
    ).withColumn(
        "is_bad", ~in_service_area("start_latitude", "start_longitude").eqNullSafe(True)
    )
    timeline = flagged.selectExpr(
        "start_station_id",
        "starttime",
        "is_bad",
        *(f"IF(is_bad, {name}, NULL) AS {name}" for name in ROW_KEYS),
        # Negate the coordinates so that max() breaks timestamp ties by the smallest position.
        "IF(is_bad, NULL, -start_latitude) AS south",
        "IF(is_bad, NULL, -start_longitude) AS west",
    )
    last_valid_position = max_preceding(
        expr("IF(is_bad, NULL, struct(starttime, south, west))")
    )
    return (
        scan_by_key(
            timeline,
            ["start_station_id"],
            ["starttime", "is_bad", *ROW_KEYS],
            {"fix": last_valid_position},
        )
        .filter("is_bad")
        .selectExpr(
            *ROW_KEYS,
            "start_station_id",
            "starttime",
            "-fix.south AS repaired_latitude",
            "-fix.west AS repaired_longitude",
            "fix.starttime AS observed_at",
        )
    )


def snap_trip_ends(
    records: DataFrame, registry: DataFrame, radius_km: float = SNAP_RADIUS_KM
) -> DataFrame:
    """For each row without an end station, find the nearest registry station within ``radius_km``.

    Each station is replicated to its grid cell and the eight neighboring cells, so an equi-join on
    the cell matches a trip end to every station in range with few extra candidates.
    """
    # Make cells slightly wider than the radius so rounding never excludes a station on the boundary.
    cell_km = radius_km * 1.001
    row = grid_row("latitude", cell_km)
    column = grid_column("longitude", cell_km)
    station_cells = (
        registry.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .withColumn("cell_row", explode(sequence(row - 1, row + 1)))
        .withColumn("cell_column", explode(sequence(column - 1, column + 1)))
    )
    trip_ends = (
        records.filter("end_station_id IS NULL")
        .filter(in_service_area("end_latitude", "end_longitude"))
        .select(*ROW_KEYS, "end_latitude", "end_longitude")
    )
    distance = distance_km("end_latitude", "end_longitude", "latitude", "longitude")
    candidate = when(
        distance <= radius_km, struct(distance.alias("distance_km"), "station_id")
    )
    return (
        trip_ends.distinct()
        .withColumns(
            {
                "cell_row": grid_row("end_latitude", cell_km),
                "cell_column": grid_column("end_longitude", cell_km),
            }
        )
        .join(station_cells, ["cell_row", "cell_column"], "left")
        .groupBy(*trip_ends.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*trip_ends.columns, "nearest.station_id", "nearest.distance_km")
    )
