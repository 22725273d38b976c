"""Time series operators that use the preceding and following readings of the same station.

Inputs are archive *records*, which have second-level precision. Partitioning a window by station alone
would send a high-volume station to a single task. To avoid that skew, each series is split into
multi-day blocks, and records near a boundary are replicated into the adjacent block as context.
Each operator shuffles once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.dates import HOURS_PER_DAY, month_key, year_key
from gaugeline.functions.numbers import exact_sum, millionths, zero_if_tiny
from gaugeline.functions.parsing import parse_second_of_day
from gaugeline.operators.readings import is_usable
from gaugeline.options import require_positive

GOOD = "good"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = HOURS_PER_DAY * _SECONDS_PER_HOUR
_SECONDS_PER_BLOCK = 32 * _SECONDS_PER_DAY


def _day_start() -> Column:
    return F.unix_date("obs_date").cast("long") * _SECONDS_PER_DAY


def _epoch_seconds() -> Column:
    """Return the observation time in seconds since the Unix epoch, or null if the time is invalid."""
    return _day_start() + parse_second_of_day(F.col("obs_time"))


def _block_id(timestamp: Column) -> Column:
    return F.floor(timestamp / _SECONDS_PER_BLOCK)


def _explode_time_blocks(records: DataFrame, context_hours: float) -> DataFrame:
    """Explode each usable record into one row per ``block`` within ``context_hours`` of it.

    Adds the epoch timestamp as ``moment`` and drops records without a valid time.
    """
    timestamp = F.col("moment")
    context_seconds = context_hours * _SECONDS_PER_HOUR
    block_ids = F.explode(
        F.sequence(
            _block_id(timestamp - context_seconds),
            _block_id(timestamp + context_seconds),
        )
    )
    return (
        records.filter(is_usable())
        .withColumn("moment", _epoch_seconds())
        .withColumn("block", block_ids)
    )


def _block_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("station", "block", *extra_keys)


def _with_superseded(blocks: DataFrame) -> DataFrame:
    """Flag all but one record per station and timestamp as ``superseded``.

    Prefers the latest ``received_at``, then the highest value. The other columns break remaining ties.
    """
    dedup_window = _block_window().orderBy(
        "moment", F.desc("received_at"), F.desc("value"), *blocks.columns
    )
    return blocks.withColumn(
        "superseded", F.lag("moment").over(dedup_window).eqNullSafe(F.col("moment"))
    )


def screen_records(
    records: DataFrame,
    neighbour_hours: float = 12,
    spike_degrees: float = 10,
    stuck_readings: int = 4,
) -> DataFrame:
    """Add a data quality ``verdict`` to every record, using the first rule that matches.

    - ``unusable``: missing a station, date, valid time or finite value.
    - ``superseded``: a later record has the same station and timestamp.
    - ``spike``: more than ``spike_degrees`` above both neighbours, or below both.
    - ``stuck``: part of a run of at least ``stuck_readings`` neighbours with the same value.
    - ``good``: none of the above.

    Neighbours are consecutive readings of a station at most ``neighbour_hours`` apart, ignoring
    unusable and superseded records. Values are compared exactly, to six decimal places.
    """
    require_positive("neighbour_hours", neighbour_hours)
    require_positive("stuck_readings - 1", min_repeats := stuck_readings - 1)
    window = _block_window("superseded").orderBy("moment")
    scaled_value = millionths(F.col("value"))

    def diff_from_neighbour(offset: int) -> Column:
        in_range = (
            F.abs(F.col("moment") - F.lag("moment", offset).over(window))
            <= neighbour_hours * _SECONDS_PER_HOUR
        )
        return F.when(in_range, scaled_value - F.lag(scaled_value, offset).over(window))

    prev_diff = F.col("above_before")
    next_diff = F.col("above_after")
    with_diffs = (
        _with_superseded(_explode_time_blocks(records, min_repeats * neighbour_hours))
        .withColumns(
            {
                "above_before": diff_from_neighbour(1),
                "above_after": diff_from_neighbour(-1),
            }
        )
        .withColumn(
            "ends_chain",
            F.count_if(prev_diff == 0).over(window.rowsBetween(1 - min_repeats, 0))
            == min_repeats,
        )
    )
    limit = millionths(F.lit(float(spike_degrees)))
    verdict = (
        F.when(F.col("superseded"), "superseded")
        .when(
            ((prev_diff > limit) & (next_diff > limit))
            | ((prev_diff < -limit) & (next_diff < -limit)),
            "spike",
        )
        .when(F.max("ends_chain").over(window.rowsBetween(0, min_repeats)), "stuck")
        .otherwise(GOOD)
    )
    classified = with_diffs.withColumn("verdict", verdict).filter(
        F.col("block") == _block_id(F.col("moment"))
    )
    unusable = records.filter(
        ~(is_usable() & _epoch_seconds().isNotNull()).eqNullSafe(True)
    )
    return classified.select(*records.columns, "verdict").union(
        unusable.withColumn("verdict", F.lit("unusable"))
    )


def hourly_series(records: DataFrame, max_gap_hours: float = 6) -> DataFrame:
    """Resample records to full hours and return ``station, obs_date, obs_hour, value, interpolated``.

    An hour without a reading is linearly interpolated if the surrounding readings are at most
    ``max_gap_hours`` apart, and omitted otherwise. Records with the same station and timestamp are
    deduplicated by keeping the latest received, then the highest value.
    """
    require_positive("max_gap_hours", max_gap_hours)
    timestamp, value, next_row, hour = map(F.col, ("moment", "value", "later", "hour"))
    deduped = _with_superseded(
        _explode_time_blocks(records, max_gap_hours).drop("obs_date", "obs_time")
    ).filter("NOT superseded")
    intervals = deduped.withColumn(
        "later",
        F.lead(F.struct(timestamp, value)).over(_block_window().orderBy("moment")),
    )
    end = F.when(
        next_row["moment"] - timestamp <= max_gap_hours * _SECONDS_PER_HOUR,
        next_row["moment"] - 1,
    ).otherwise(timestamp)
    first_hour = F.ceil(timestamp / _SECONDS_PER_HOUR)
    last_hour = F.floor(end / _SECONDS_PER_HOUR)
    full_hours = F.explode(
        F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
    )
    elapsed = hour * _SECONDS_PER_HOUR - timestamp
    interpolated_value = value + (next_row["value"] - value) * (
        elapsed / (next_row["moment"] - timestamp)
    )
    return (
        intervals.filter(F.col("block") == _block_id(timestamp))
        .withColumn("hour", full_hours)
        .select(
            "station",
            F.date_from_unix_date(F.floor(hour / HOURS_PER_DAY).cast("int")).alias(
                "obs_date"
            ),
            F.pmod(hour, F.lit(HOURS_PER_DAY)).cast("int").alias("obs_hour"),
            zero_if_tiny(
                F.when(elapsed == 0, value).otherwise(interpolated_value)
            ).alias("value"),
            (elapsed > 0).alias("interpolated"),
        )
    )


def with_nearest_value(
    records: DataFrame, lookup: DataFrame, reach_hours: float, output_column: str
) -> DataFrame:
    """As-of join each usable record to the same station's ``lookup`` value that is nearest in time.

    Returns ``station, obs_date, value`` plus the match in ``output_column``. Ties go to the earlier
    value. The match is null if there is none within ``reach_hours`` or the record has no valid time.
    """
    require_positive("reach_hours", reach_hours)
    left = records.filter(is_usable()).select(
        "station",
        _block_id(_day_start()).alias("block"),
        _epoch_seconds().alias("moment"),
        "obs_date",
        "value",
    )
    right = _explode_time_blocks(lookup, reach_hours).select(
        "station", "block", "moment", "received_at", F.col("value").alias("offer")
    )

    def find_candidate(time_order: Column) -> Column:
        """Return the last lookup timestamp and value up to the current row in ``time_order``.

        Within a timestamp, lookup rows sort first, with the preferred duplicate last among them.
        """
        window = _block_window().orderBy(
            time_order, F.isnull("offer"), "received_at", "offer"
        )
        candidate = F.when(F.isnotnull("offer"), F.struct("moment", "offer"))
        return F.last(candidate, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    combined = left.unionByName(right, allowMissingColumns=True)
    filled = combined.withColumns(
        {
            "before": find_candidate(F.asc("moment")),
            "after": find_candidate(F.desc("moment")),
        }
    )
    prev_gap = F.col("moment") - F.col("before.moment")
    next_gap = F.col("after.moment") - F.col("moment")
    max_gap = F.lit(reach_hours * _SECONDS_PER_HOUR)
    nearest = F.when(
        prev_gap <= F.least(next_gap, max_gap), F.col("before.offer")
    ).when(next_gap <= max_gap, F.col("after.offer"))
    return filled.filter(F.isnull("offer")).select(
        "station", "obs_date", "value", nearest.alias(output_column)
    )


def snow_and_rain_totals(
    precipitation: DataFrame,
    temperature: DataFrame,
    snow_degrees: float = 1,
    reach_hours: float = 6,
) -> DataFrame:
    """Return ``snow_prec, rain_prec, unknown_prec, readings, matched_readings`` per station and month.

    Precipitation is classified as snow if the temperature nearest in time is at most ``snow_degrees``,
    rain if it is higher, and unknown if no temperature reading matches.
    """
    is_snow = F.col("degrees") <= snow_degrees
    conditions = {
        "snow_prec": is_snow,
        "rain_prec": ~is_snow,
        "unknown_prec": is_snow.isNull(),
    }
    matched = with_nearest_value(precipitation, temperature, reach_hours, "degrees")
    return matched.groupBy("station", year_key(), month_key()).agg(
        *(
            exact_sum(F.when(cond, F.col("value")).otherwise(0.0)).alias(name)
            for name, cond in conditions.items()
        ),
        F.count("*").alias("readings"),
        F.count("degrees").alias("matched_readings"),
    )
