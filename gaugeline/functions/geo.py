"""Spherical geometry functions. Coordinates are in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.defaults import EARTH_RADIUS_KM

_CURVE_BITS = 30


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    latitude: Column
    longitude: Column

    @classmethod
    def columns(cls, prefix: str = "") -> "Point":
        """Create a point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
        return cls(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))

    @classmethod
    def fixed(cls, latitude: float, longitude: float) -> "Point":
        """Create a point from literal coordinates."""
        return cls(F.lit(float(latitude)), F.lit(float(longitude)))


def is_on_globe(point: Point) -> Column:
    """Check that the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return point.latitude.between(-90, 90) & point.longitude.between(-180, 180)


def great_circle_km(
    first: Point,
    second: Point,
    radius_km: float = EARTH_RADIUS_KM,
    swap_axes: bool = False,
) -> Column:
    """Return the haversine distance between two points. Both must be non-null.

    ``swap_axes`` swaps latitude and longitude in both points, to reproduce series that
    were computed that way.
    """
    if swap_axes:
        first = Point(*reversed(first))
        second = Point(*reversed(second))
    lat_term = F.pow(F.sin(F.radians(second.latitude - first.latitude) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(second.longitude - first.longitude) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(first.latitude))
        * F.cos(F.radians(second.latitude))
        * lon_term
    )
    # Rounding error can push the term just outside [0, 1], where sqrt or asin returns NaN.
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))
    return F.asin(F.sqrt(clamped)) * (2 * radius_km)


def unit_vector(point: Point) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and the date line."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def z_order(point: Point) -> Column:
    """Return the point's Z-order index. Sorting by it approximately preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(F.floor(fraction * (2**_CURVE_BITS - 1))), 4, 10).cast(
            "long"
        )

    return spread_bits((point.latitude + 90) / 180) * 2 + spread_bits(
        (point.longitude + 180) / 360
    )
