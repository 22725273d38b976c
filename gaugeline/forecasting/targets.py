"""Forecasts for a list of target locations and dates, each using the history as of its own date.

A reading's day weight is independent of its station's location, so each task first pre-aggregates
its readings into day-weighted sums per station and hour, for a whole batch of targets. This keeps
the join with the station table small even for high-volume stations. Distance weights are then
applied by matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import TARGET_HOURS
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.forecasting.sums import (
    SUM_COLUMNS,
    apply_hour_kernel,
    aggregate_sums,
    compute_predictions,
    filter_usable_history,
)
from gaugeline.functions.dates import DAYS_PER_YEAR, HOURS_PER_DAY
from gaugeline.functions.matrices import distance_matrix_km
from gaugeline.operators.features import expand_target_hours
from gaugeline.operators.stations import (
    moved_site_distances,
    station_extents,
    usable_targets,
)
from gaugeline.plans.batches import coalesce_batches
from gaugeline.plans.requests import split_into_batches
from gaugeline.plans.workspace import checkpoint

TARGETS_PER_SCAN = 64

_ROWS_PER_REDUCTION = 2**21
_ROWS_PER_SLICE = 2**17
_ROWS_PER_PRODUCT = 200
_DAYS_PER_LOOKUP = 2**10
_READING_BYTES = 32
_GROUP_KEYS = ("target_id", "obs_hour", "h_distance", "h_date")
_READINGS_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "obs_date": pa.date32(),
        "obs_hour": pa.int32(),
        "value": pa.float64(),
    }
)
_DAY_SUMS_SCHEMA = (
    "station string, obs_date date, obs_hour int, value double, day_sums binary"
)
_TARGET_SUMS_SCHEMA = "target_id bigint, obs_hour int, " + ", ".join(
    f"{name} double" for name in (*_GROUP_KEYS[2:], *SUM_COLUMNS)
)


def _dictionary_encode_stations(readings: pa.RecordBatch) -> pa.RecordBatch:
    """Return a copy with ``station`` dictionary-encoded. It shares no buffers, so the input can be freed."""
    station = readings["station"].dictionary_encode()
    hour = readings["obs_hour"].cast(pa.int8())
    date, value = (pa.concat_arrays([readings[name]]) for name in ("obs_date", "value"))
    return pa.record_batch([station, date, hour, value], _READINGS_SCHEMA.names)


def _station_hour_keys(readings: pa.RecordBatch) -> np.ndarray:
    return (
        readings["station"].dictionary_encode().indices.to_numpy() * HOURS_PER_DAY
        + readings["obs_hour"].to_numpy()
    )


def _sorted_slices(readings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sort dictionary-encoded readings by station-hour key and yield them one decoded slice at a time."""
    sort_order = np.argsort(_station_hour_keys(readings), kind="stable")
    for start in range(0, len(sort_order), _ROWS_PER_SLICE):
        yield readings.take(sort_order[start : start + _ROWS_PER_SLICE]).cast(
            _READINGS_SCHEMA
        )


class _TargetKernels:
    """Day and distance kernels for a batch of targets and a set of (distance, day) bandwidth pairs."""

    def __init__(
        self,
        targets: pa.Table,
        bandwidths: Sequence[tuple[float, float]],
        config: KernelConfig,
    ):
        self.axes = (
            ("longitude", "latitude") if config.swap_axes else ("latitude", "longitude")
        )
        self.radius_km = config.radius_km
        self.min_lead = 0 if config.include_target_day else 1
        self.ids = targets["target_id"].to_numpy().astype(np.int64)
        self.days, self.day_of_target = np.unique(
            targets["target_date"].cast(pa.int32()), return_inverse=True
        )
        self.places = np.column_stack([targets[f"target_{axis}"] for axis in self.axes])
        self.h_distances, self.h_dates = np.array(
            sorted(set(bandwidths)), dtype=float
        ).T

        # An infinite bandwidth gives every reading a weight of 1. Appending it to each list yields the
        # unweighted sums and the sums under each weight alone, which the sum kernel needs.
        self.place_widths = np.append(np.unique(self.h_distances), np.inf)
        self.day_widths = np.append(np.unique(self.h_dates), np.inf)

        # Lookup table by day distance and bandwidth. The final row of zeros masks days outside a target's history.
        day_distances = np.arange(DAYS_PER_YEAR)
        day_distances = (
            np.minimum(day_distances, DAYS_PER_YEAR - day_distances)
            if config.circular
            else day_distances
        )
        self.day_kernel = np.pad(
            np.exp(-((day_distances[:, None] / self.day_widths) ** 2)), ((0, 1), (0, 0))
        )

    def weigh_days(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each station-hour into a ``day_sums`` row, unless its raw readings take fewer bytes.

        Sorting more readings at once produces fewer partial sums. To limit memory use, only an encoded copy
        is buffered, and the aggregation, which needs several times its input size, runs one slice at a time.
        """
        sums_bytes = 2 * len(self.days) * self.day_widths.nbytes
        for readings in chain.from_iterable(
            map(
                _sorted_slices,
                coalesce_batches(
                    map(_dictionary_encode_stations, batches), _ROWS_PER_REDUCTION
                ),
            )
        ):
            _, group_ids, counts = np.unique(
                _station_hour_keys(readings), return_inverse=True, return_counts=True
            )
            should_aggregate = counts[group_ids] * _READING_BYTES >= sums_bytes
            raw_readings = readings.filter(~should_aggregate)
            yield raw_readings.append_column(
                "day_sums", pa.nulls(len(raw_readings), pa.binary())
            )
            yield from self._summed(readings.filter(should_aggregate))

    def _summed(self, readings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield one row per station-hour, with weights and weighted values summed by target day and bandwidth."""
        sort_order = np.argsort(keys := _station_hour_keys(readings))
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        first_rows = readings.take(sort_order[is_group_start])
        offset = 0
        for sums in self._day_sums(readings, sort_order, np.cumsum(is_group_start)):
            yield first_rows.slice(offset, len(sums)).append_column(
                "day_sums", pa.array(sums, pa.binary())
            )
            offset += len(sums)

    def _day_sums(
        self, readings: pa.RecordBatch, sort_order: np.ndarray, group_ids: np.ndarray
    ) -> Iterator[list[bytes]]:
        """Yield the serialized sums for each group of sorted readings, a few hundred groups at a time."""
        days, day_idx = np.unique(
            readings["obs_date"].cast(pa.int32()).to_numpy()[sort_order],
            return_inverse=True,
        )
        weights = self._day_weights(days)
        values = readings["value"].to_numpy()[sort_order]
        serialized, carry = [], 0.0
        # A small chunk of sorted rows spans few groups, so a small matrix product computes the group sums.
        for start in range(0, len(group_ids), _ROWS_PER_PRODUCT):
            chunk = slice(start, start + _ROWS_PER_PRODUCT)
            group_mask = (
                group_ids[chunk]
                == np.arange(group_ids[start], group_ids[chunk][-1] + 1)[:, None]
            )
            sums = list(
                np.hstack(
                    np.stack([group_mask, group_mask * values[chunk]])
                    @ weights.take(day_idx[chunk], axis=0)
                )
            )
            sums[0] += carry
            group_continues = (
                chunk.stop < len(group_ids)
                and group_ids[chunk.stop] == group_ids[chunk.stop - 1]
            )
            carry = sums.pop() if group_continues else 0.0
            serialized += map(np.ndarray.tobytes, sums)
            if len(serialized) >= _ROWS_PER_PRODUCT or chunk.stop >= len(group_ids):
                yield serialized
                serialized = []

    def _day_weights(self, days: np.ndarray) -> np.ndarray:
        """Return a weight matrix with one row per observation day and one column per target day and bandwidth."""
        weights = np.empty((len(days), len(self.days), len(self.day_widths)))
        for start in range(0, len(days), _DAYS_PER_LOOKUP):
            chunk = slice(start, start + _DAYS_PER_LOOKUP)
            lead_days = self.days - days[chunk, None]
            weights[chunk] = self.day_kernel.take(
                np.where(lead_days >= self.min_lead, lead_days % DAYS_PER_YEAR, -1),
                axis=0,
            )
        return weights.reshape(len(days), len(self.days) * len(self.day_widths))

    def weigh_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Apply distance weights to :meth:`weigh_days` rows joined with station ``sites`` and yield kernel sums."""
        # moments[0] accumulates distance weight * day weight; moments[1] accumulates that product * value.
        moments = np.zeros(
            (
                2,
                HOURS_PER_DAY,
                len(self.ids),
                len(self.place_widths),
                len(self.day_widths),
            )
        )
        for batch in batches:
            raw_readings = batch.filter(batch["day_sums"].is_null()).drop_columns(
                "day_sums"
            )
            aggregated = pa.concat_batches(
                [batch.drop_null(), *self._summed(raw_readings)]
            )
            hours = aggregated["obs_hour"].to_numpy()
            for hour in np.unique(hours):
                rows = aggregated.filter(hours == hour)
                day_sums = np.frombuffer(b"".join(rows["day_sums"].to_pylist()))
                day_sums = day_sums.reshape(len(rows), 2, len(self.days), -1).transpose(
                    1, 2, 0, 3
                )
                moments[:, hour] += (
                    self._place_weights(rows["sites"]) @ day_sums[:, self.day_of_target]
                )
        yield self._as_sums(moments)

    def _place_weights(self, sites: pa.ListArray) -> np.ndarray:
        """Return distance weights indexed by target, bandwidth and row, using each row's nearest site."""
        coordinates = np.column_stack(
            [sites.flatten().field(axis) for axis in self.axes]
        )
        site_distances = distance_matrix_km(coordinates, self.places, self.radius_km)
        min_distances = np.minimum.reduceat(
            site_distances, sites.offsets.to_numpy()[:-1]
        )
        return np.exp(-((min_distances.T[:, None] / self.place_widths[:, None]) ** 2))

    def _as_sums(self, moments: np.ndarray) -> pa.RecordBatch:
        """Convert ``moments`` to kernel sums: one row per bandwidth pair for each hour and target with readings."""
        hour, target_idx, pair_idx = np.nonzero(
            moments[0, :, :, -1, -1, None] * np.ones(len(self.h_dates))
        )
        h_distance_idx = np.searchsorted(self.place_widths, self.h_distances[pair_idx])
        h_date_idx = np.searchsorted(self.day_widths, self.h_dates[pair_idx])
        keys = (
            self.ids[target_idx],
            hour.astype(np.int32),
            self.h_distances[pair_idx],
            self.h_dates[pair_idx],
        )
        unweighted = moments[:, hour, target_idx, -1, -1]
        sum_moments = (
            moments[:, hour, target_idx, h_distance_idx, -1]
            + moments[:, hour, target_idx, -1, h_date_idx]
        )
        product_moments = moments[:, hour, target_idx, h_distance_idx, h_date_idx]
        return pa.record_batch(
            [*keys, *unweighted, *sum_moments, *product_moments],
            names=[*_GROUP_KEYS, *SUM_COLUMNS],
        )


def _nearest_sites(
    stations: DataFrame, targets: DataFrame, config: KernelConfig
) -> DataFrame:
    """Return ``station, sites``: the station's only position or, if it has moved, its nearest site to each target."""
    extents = checkpoint(station_extents(stations))
    site_distances = moved_site_distances(
        stations, extents, targets, config.radius_km, config.swap_axes
    )
    nearest_site = F.min_by(F.struct("latitude", "longitude"), "distance_km").alias(
        "site"
    )
    moved_stations = (
        site_distances.groupBy("station", "target_id")
        .agg(nearest_site)
        .groupBy("station")
        .agg(F.collect_set("site"))
    )
    return (
        extents.filter("NOT moved")
        .select("station", F.array("position").alias("sites"))
        .union(moved_stations)
    )


def target_sums(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    bandwidths: Sequence[tuple[float, float]],
    config: KernelConfig,
    targets_per_scan: int = TARGETS_PER_SCAN,
) -> DataFrame:
    """Compute kernel sums by ``target_id, obs_hour, h_distance, h_date``, applying the distance and day kernels.

    ``bandwidths`` lists the (distance, day) bandwidth pairs. Each scan of the readings covers all pairs
    for a batch of about ``targets_per_scan`` targets, up to the latest target date in that batch.
    """

    def compute_batch_sums(batch: DataFrame) -> DataFrame:
        kernels = _TargetKernels(batch.toArrow(), bandwidths, config)
        max_target_date = F.date_from_unix_date(
            F.lit(max(kernels.days.tolist(), default=None))
        )
        readings = filter_usable_history(temperature, config, max_target_date).select(
            "station", "obs_date", "obs_hour", "value"
        )
        day_sums = readings.mapInArrow(kernels.weigh_days, _DAY_SUMS_SCHEMA)
        # Spark estimates the size of the sums from the scanned columns, so it could broadcast them without this hint.
        joined = day_sums.join(
            _nearest_sites(stations, batch, config).hint("shuffle_hash"), "station"
        )
        return joined.select(*readings.columns, "sites", "day_sums").mapInArrow(
            kernels.weigh_places, _TARGET_SUMS_SCHEMA
        )

    batches = split_into_batches(usable_targets(targets), targets_per_scan)
    return aggregate_sums(
        reduce(DataFrame.unionByName, map(compute_batch_sums, batches)), *_GROUP_KEYS
    )


def forecast_targets(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = CORRECTED_CONFIG,
    targets_per_scan: int = TARGETS_PER_SCAN,
) -> DataFrame:
    """Return ``target_id, kernel, target_hour, prediction`` for every request.

    ``targets`` must have a unique ``target_id``, a ``latitude``, a ``longitude`` and a ``target_date``.
    Requests without a usable location, date or history get null predictions. Requests are
    deduplicated before forecasting, so duplicates get identical results.
    """
    request_keys = ["latitude", "longitude", "target_date"]
    distinct_targets = checkpoint(
        targets.groupBy(*request_keys).agg(F.min("target_id").alias("target_id"))
    )
    sums = target_sums(
        temperature,
        stations,
        distinct_targets,
        [config.bandwidths[:2]],
        config,
        targets_per_scan,
    )
    hourly_sums = (
        apply_hour_kernel(sums, hours, config, "target_id")
        .join(distinct_targets, "target_id")
        .drop("target_id")
    )
    joined = expand_target_hours(
        targets.select("target_id", *request_keys), hours
    ).join(hourly_sums, [*request_keys, "target_hour"], "left")
    predictions = compute_predictions(joined, ["target_id", "target_hour"])
    return predictions.select("target_id", "kernel", "target_hour", "prediction")
