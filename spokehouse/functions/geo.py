"""Geospatial helpers. The service area is small enough to use a planar approximation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Bounding box of the service area in degrees (inclusive).
LATITUDE_BOUNDS = (40, 41)
LONGITUDE_BOUNDS = (-75, -73)

# Approximate length of one degree within the service area.
KM_PER_DEGREE_LATITUDE = 111.32
KM_PER_DEGREE_LONGITUDE = 85.0


def in_service_area(latitude: str, longitude: str) -> Column:
    """Check whether a point is inside the bounding box; null or false if a coordinate is null."""
    return expr(
        f"""{latitude} >= {LATITUDE_BOUNDS[0]} AND {latitude} <= {LATITUDE_BOUNDS[1]}
            AND {longitude} >= {LONGITUDE_BOUNDS[0]} AND {longitude} <= {LONGITUDE_BOUNDS[1]}"""
    )


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    north_km = f"({other_latitude} - {latitude}) * {KM_PER_DEGREE_LATITUDE}D"
    east_km = f"({other_longitude} - {longitude}) * {KM_PER_DEGREE_LONGITUDE}D"
    return expr(f"sqrt(({north_km}) * ({north_km}) + ({east_km}) * ({east_km}))")


def grid_row(latitude: str, cell_km: float) -> Column:
    """Return the row index of ``latitude`` in a square grid with cell size ``cell_km``."""
    return expr(f"floor({latitude} * {KM_PER_DEGREE_LATITUDE}D / {cell_km}D)")


def grid_column(longitude: str, cell_km: float) -> Column:
    """Return the column index of ``longitude`` in a square grid with cell size ``cell_km``."""
    return expr(f"floor({longitude} * {KM_PER_DEGREE_LONGITUDE}D / {cell_km}D)")
