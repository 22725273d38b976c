"""NumPy implementation of great-circle distance, for tasks that operate on matrices."""

import numpy as np

from gaugeline.defaults import EARTH_RADIUS_KM


def distance_matrix_km(
    first: np.ndarray, second: np.ndarray, radius_km: float = EARTH_RADIUS_KM
) -> np.ndarray:
    """Return the pairwise haversine distances between two arrays of ``latitude, longitude`` rows."""
    first, second = np.radians(first)[:, None], np.radians(second)
    lat_term, lon_term = (
        np.sin((second[..., axis] - first[..., axis]) / 2) ** 2 for axis in (0, 1)
    )
    haversine = lat_term + np.cos(first[..., 0]) * np.cos(second[..., 0]) * lon_term
    return 2 * radius_km * np.arcsin(np.sqrt(haversine.clip(0, 1)))
