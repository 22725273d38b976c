"""Argument validation that fails fast, before any cluster time is spent."""

import math
from collections.abc import Collection

from gaugeline.functions.dates import ALL_HOURS


def require_choice(name: str, value: object, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"{name} must be one of {', '.join(map(repr, choices))}, not {value!r}"
        )


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is positive and finite."""
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be positive and finite, not {value!r}")


def require_valid_coordinates(latitude: float, longitude: float) -> None:
    """Raise ``ValueError`` unless latitude is in [-90, 90] and longitude is in [-180, 180]."""
    if not (abs(latitude) <= 90 and abs(longitude) <= 180):
        raise ValueError(
            f"no place has latitude {latitude!r} and longitude {longitude!r}"
        )


def validate_hours(hours: Collection[int]) -> list[int]:
    """Return the sorted, distinct hours. Raise ``ValueError`` if there are none or any is outside 0 to 23."""
    if not hours or not all(hour in ALL_HOURS for hour in hours):
        raise ValueError(f"hours must be one or more of 0 to 23, not {hours!r}")
    return sorted(set(hours))
