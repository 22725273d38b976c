"""Sigma clipping to remove sensor spikes, per station and calendar month.

Readings are first aggregated into value counts. Sensor resolution is limited, so even the highest-volume
station then has only a few hundred rows per month, and all passes run on one array per group.
Groups with too many distinct values for a single task use a distributed, row-based fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dates import month_key
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.options import require_positive
from gaugeline.plans.skew import lookup_join
from gaugeline.plans.workspace import checkpoint

MAX_ARRAY_VALUES = 50_000

_GROUP_KEYS = ["station", "month"]
_TEMPERATURE_COLUMNS = ["min_temp", "max_temp", "mean_temp"]
# Floating-point tolerance, so a reading exactly on the threshold is always kept.
_EPSILON = 1e-9


def _is_spike(value: Column, mean: Column, variance: Column, sigmas: float) -> Column:
    return F.abs(value - mean) > sigmas * F.sqrt(variance) + _EPSILON


def _array_count(value_counts: Column) -> Column:
    return F.aggregate(
        value_counts, F.lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
    )


def _with_array_mean(
    value_counts: Column,
    transform: Callable[[Column], Column],
    finish: Callable[[Column], Column],
) -> Column:
    """Return ``finish(mean)``, evaluating the count-weighted mean of ``transform(value)`` only once."""

    def merge(acc: Column, entry: Column) -> Column:
        return F.array(
            acc[0] + transform(entry["value"]) * entry["count"], acc[1] + entry["count"]
        )

    return F.aggregate(
        value_counts,
        F.lit([0.0, 0.0]),
        merge,
        lambda acc: finish(F.try_divide(acc[0], acc[1])),
    )


def _clip_as_arrays(
    value_counts: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Run the clipping passes on one array per group, skipping further passes once the group converges."""

    def remove_spikes(remaining: Column) -> Column:
        def clip_around_mean(mean: Column) -> Column:
            return _with_array_mean(
                remaining,
                lambda value: F.pow(value - mean, 2),
                lambda variance: F.filter(
                    remaining,
                    lambda entry: ~_is_spike(entry["value"], mean, variance, sigmas),
                ),
            )

        return _with_array_mean(remaining, lambda value: value, clip_around_mean)

    def make_state(remaining: Column, size_before: Column, passes: Column) -> Column:
        return F.struct(
            remaining.alias("left"),
            size_before.alias("size_before"),
            passes.alias("passes"),
        )

    def has_shrunk(state: Column) -> Column:
        return F.size(state["left"]) < state["size_before"]

    def run_pass(state: Column, pass_number: Column) -> Column:
        next_state = make_state(
            remove_spikes(state["left"]), F.size(state["left"]), pass_number
        )
        return F.when((pass_number == 1) | has_shrunk(state), next_state).otherwise(
            state
        )

    groups = value_counts.groupBy(*_GROUP_KEYS).agg(
        F.collect_list(F.struct("value", "count")).alias("tallies"),
        F.sum("count").alias("readings"),
    )
    pass_numbers = F.sequence(F.lit(1), F.lit(max_passes))
    clipped = groups.withColumn(
        "end",
        F.aggregate(
            pass_numbers, make_state(F.col("tallies"), F.lit(0), F.lit(0)), run_pass
        ),
    )
    final_state = F.col("end")
    return clipped.select(
        *_GROUP_KEYS,
        _array_count(final_state["left"]).alias("kept"),
        (F.col("readings") - _array_count(final_state["left"])).alias("removed"),
        F.when(has_shrunk(final_state), final_state["passes"])
        .otherwise(final_state["passes"] - 1)
        .alias("passes"),
        F.array_min(final_state["left"]["value"]).alias("min_temp"),
        F.array_max(final_state["left"]["value"]).alias("max_temp"),
        _with_array_mean(
            final_state["left"], lambda value: value, lambda mean: mean
        ).alias("mean_temp"),
    )


def _clip_as_rows(value_counts: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Run each pass by joining group statistics back to the rows, recording which pass removed each value."""
    value = F.col("value")
    is_kept = F.col("removed_in").isNull()
    kept_count = F.when(is_kept, F.col("count")).otherwise(0)

    def kept_mean(expr: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(is_kept, expr * F.col("count"))), F.sum(kept_count)
        )

    df = value_counts.withColumn("removed_in", F.lit(None).cast("int"))
    for pass_number in range(1, max_passes + 1):
        for name, expr in {
            "mean": value,
            "variance": F.pow(value - F.col("mean"), 2),
        }.items():
            df = lookup_join(
                df,
                checkpoint(df.groupBy(*_GROUP_KEYS).agg(kept_mean(expr).alias(name))),
                _GROUP_KEYS,
            )
        removal_pass = F.when(
            _is_spike(value, F.col("mean"), F.col("variance"), sigmas), pass_number
        )
        df = checkpoint(
            df.select(
                *value_counts.columns,
                F.coalesce("removed_in", removal_pass).alias("removed_in"),
            )
        )
    return df.groupBy(*_GROUP_KEYS).agg(
        F.sum(kept_count).alias("kept"),
        F.sum(F.col("count") - kept_count).alias("removed"),
        F.coalesce(F.max("removed_in"), F.lit(0)).alias("passes"),
        F.min(F.when(is_kept, value)).alias("min_temp"),
        F.max(F.when(is_kept, value)).alias("max_temp"),
        kept_mean(value).alias("mean_temp"),
    )


def clip_spikes(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 5,
    max_array_values: int = MAX_ARRAY_VALUES,
) -> DataFrame:
    """Sigma-clip the readings per station and calendar month, across all years.

    Returns ``station, month, kept, removed, passes, min_temp, max_temp, mean_temp``. Each pass removes
    readings more than ``sigmas`` standard deviations from the mean of the remaining readings.
    ``passes`` counts the passes that removed at least one reading. The temperature statistics cover
    only the kept readings.
    """
    require_positive("sigmas", sigmas)
    require_positive("max_passes", max_passes)
    value_counts = checkpoint(readings.groupBy("station", month_key(), "value").count())
    large_groups = (
        value_counts.groupBy(*_GROUP_KEYS)
        .agg((F.count("*") > max_array_values).alias("wide"))
        .filter("wide")
    )
    if large_groups.isEmpty():
        clipped = _clip_as_arrays(value_counts, sigmas, max_passes)
    else:
        flagged = lookup_join(
            value_counts, checkpoint(large_groups), _GROUP_KEYS, "left"
        )
        clipped = _clip_as_arrays(
            flagged.filter(F.col("wide").isNull()), sigmas, max_passes
        ).unionByName(
            _clip_as_rows(flagged.filter("wide").drop("wide"), sigmas, max_passes)
        )
    return clipped.withColumns(
        {name: zero_if_tiny(F.col(name)) for name in _TEMPERATURE_COLUMNS}
    )
