"""Geospatial functions for coordinates in degrees: distances, grid cells and bounding boxes."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, nanvl, pi, radians, sin, sqrt

from cardsieve.rules import ZoneBox

EARTH_RADIUS_KM = 6371


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # For antipodal points, rounding error can push the value above 1, where asin is undefined.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)


def unit_vector(lat: str = "lat", lon: str = "lon") -> tuple[Column, Column, Column]:
    """Convert a point to a unit vector. Unlike degrees, it can be averaged across the date line."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return a coordinate's grid cell index, rounding towards negative infinity."""
    return floor(degrees * cells_per_degree).cast("int")


def in_box(lat: Column, lon: Column, box: ZoneBox | Column) -> Column:
    """Check whether a point is in a `ZoneBox` or a struct with its fields. Bounds are inclusive."""
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)
