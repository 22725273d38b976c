"""Jobs that run a single streaming aggregation backed by Spark's state store.

Each micro-batch is partially aggregated before the shuffle and only accesses state for its own keys.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.defaults import (
    LATENESS_DAYS,
    MEAN_YEARS,
    MONTHLY_MEAN_DIVISOR,
    RECORD_YEARS,
    YearRange,
)
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import exact_array_sum
from gaugeline.functions.parsing import is_valid_time
from gaugeline.operators.readings import is_usable, within_years
from gaugeline.operators.temperature import Divisor, mean_of_extremes, yearly_records
from gaugeline.streaming.job import StreamJob

_DAYS_OF_MONTH = range(1, 32)
_SECONDS_PER_DAY = 86_400


def track_yearly_records(
    readings: DataFrame, job: StreamJob, years: YearRange | None = RECORD_YEARS
) -> StreamingQuery:
    """Incrementally maintain the result of :func:`~gaugeline.operators.temperature.yearly_records`.

    The state is only one row per year, so it uses a single partition regardless of ``job.state_partitions``.
    """
    records = yearly_records(readings, years)
    return replace(job, state_partitions=1).start_stateful(
        records, job.result.replace, "complete"
    )


def track_latest_readings(records: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert each station's latest reading by observation time as ``station, obs_date, obs_time, value``.

    Ties are broken by the latest ``received_at``, then by the highest value.
    """
    valid_df = records.filter(is_usable() & is_valid_time(F.col("obs_time")))
    latest_reading = F.max(
        F.struct("obs_date", "obs_time", "received_at", "value")
    ).alias("newest")
    latest_df = (
        valid_df.groupBy("station")
        .agg(latest_reading)
        .select("station", "newest.*")
        .drop("received_at")
    )
    return job.start_stateful(
        latest_df,
        lambda df, batch_id: job.result.upsert(df, ["station"], batch_id),
        "update",
    )


def track_monthly_mean_temperature(
    readings: DataFrame,
    job: StreamJob,
    years: YearRange | None = MEAN_YEARS,
    divisor: Divisor = MONTHLY_MEAN_DIVISOR,
) -> StreamingQuery:
    """Incrementally maintain the result of :func:`~gaugeline.operators.temperature.monthly_mean_temperature`.

    The state for each station-month holds the daily maximum and minimum values, so a late reading
    updates the monthly mean without rereading stored data.
    """
    keys = ["year", "month", "station"]
    keyed_df = within_years(readings, years).select(
        year_key(),
        month_key(),
        "station",
        F.dayofmonth("obs_date").alias("day"),
        "value",
    )
    daily_aggs = [
        F.expr(f"{agg}(IF(day = {day}, value, NULL))")
        for day in _DAYS_OF_MONTH
        for agg in ("max", "min")
    ]
    monthly_df = keyed_df.groupBy(*keys).agg(
        F.array_compact(F.array(*daily_aggs)).alias("extremes")
    )
    total_cols = {
        "extremes_total": exact_array_sum(F.col("extremes")),
        "observed_days": F.size("extremes") / 2,
    }
    means_df = monthly_df.withColumns(total_cols).select(
        *keys, mean_of_extremes(divisor)
    )
    return job.start_stateful(
        means_df, lambda df, batch_id: job.result.upsert(df, keys, batch_id), "update"
    )


def _shifted_event_time(col_name: str) -> Column:
    """Shift dates so year 0 maps to the epoch, as Spark's initial watermark would drop readings before 1970."""
    day_number = F.datediff(
        F.col(col_name).cast("date"), F.make_date(F.lit(0), F.lit(1), F.lit(1))
    )
    return F.timestamp_seconds(day_number.cast("long") * _SECONDS_PER_DAY)


def publish_closed_days(
    records: DataFrame, job: StreamJob, lateness_days: int = LATENESS_DAYS
) -> StreamingQuery:
    """Append ``station, obs_date, max_day, min_day`` once per station-day, after the watermark closes the day.

    A day closes once the stream has seen a reading received more than ``lateness_days`` after it.
    Its state is then evicted and later arrivals for that day are dropped, which bounds the state and
    keeps published rows immutable. If records are processed in arrival order, the result does not
    depend on micro-batch boundaries.

    Only ``received_at`` advances the watermark. A future-dated reading therefore closes no days
    early, and is aggregated under its observation date as usual.
    """
    time_cols = {
        "arrival": _shifted_event_time("received_at"),
        "day": _shifted_event_time("obs_date"),
    }
    events_df = (
        records.filter(is_usable())
        .withColumns(time_cols)
        .withWatermark("arrival", f"{lateness_days + 1} days")
    )
    on_time_df = events_df.filter(
        F.unix_seconds("arrival") - F.unix_seconds("day")
        <= lateness_days * _SECONDS_PER_DAY
    )
    # Spark evicts state based on the column that carries the watermark metadata.
    day_col = F.col("day").alias("day", metadata=events_df.schema["arrival"].metadata)
    by_day = on_time_df.select(day_col, "station", "obs_date", "value").groupBy(
        "day", "station", "obs_date"
    )
    closed_days_df = by_day.agg(
        F.max("value").alias("max_day"), F.min("value").alias("min_day")
    ).drop("day")
    return job.start_stateful(closed_days_df, job.result.append, "append")
