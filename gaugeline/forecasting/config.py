"""Kernel forecast configuration."""

from dataclasses import dataclass
from typing import NamedTuple

from gaugeline import defaults
from gaugeline.operators.readings import CALENDAR_RULES, CalendarRule
from gaugeline.options import require_choice, require_positive


class Bandwidths(NamedTuple):
    """Kernel bandwidths in kilometres, days and hours."""

    h_distance: float
    h_date: float
    h_time: float


@dataclass(frozen=True)
class KernelConfig:
    """Settings for filtering and weighting readings.

    Attributes:
        h_distance_km: Bandwidth of the distance kernel.
        h_date: Bandwidth of the day kernel, in days.
        h_time: Bandwidth of the hour kernel, in hours.
        swap_axes: Compute distances with latitude and longitude swapped.
        circular: Use circular day distance, so calendar days just after the target day count as close.
        rule: Which calendar days to exclude from the history.
        include_target_day: Include readings from the target date.
        radius_km: Earth radius.
    """

    h_distance_km: float = defaults.DISTANCE_BANDWIDTH_KM
    h_date: float = defaults.DATE_BANDWIDTH_DAYS
    h_time: float = defaults.TIME_BANDWIDTH_HOURS
    swap_axes: bool = False
    circular: bool = False
    rule: CalendarRule = "feb_or_29th"
    include_target_day: bool = True
    radius_km: float = defaults.EARTH_RADIUS_KM

    def __post_init__(self) -> None:
        for name in ("h_distance_km", "h_date", "h_time", "radius_km"):
            require_positive(name, getattr(self, name))
        require_choice("rule", self.rule, CALENDAR_RULES)

    @property
    def bandwidths(self) -> Bandwidths:
        return Bandwidths(
            float(self.h_distance_km), float(self.h_date), float(self.h_time)
        )


# Backward compatible with the existing forecast series, including its quirks.
# The distance bandwidth is so large that location has almost no effect.
STANDARD_CONFIG = KernelConfig(swap_axes=True)

# Recommended for new work: correct axis order, a meaningful distance bandwidth, circular day distance, no look-ahead.
CORRECTED_CONFIG = KernelConfig(
    h_distance_km=500.0, circular=True, rule="leap_day", include_target_day=False
)
