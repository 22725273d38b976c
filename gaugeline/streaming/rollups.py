"""Multi-level streaming aggregations, such as distinct station counts or the maximum of daily sums.

Chaining streaming aggregations in Spark requires a watermark, which would drop late readings, so
each job here uses a single aggregation. For distinct counts, a streaming ``dropDuplicates`` emits
the first occurrence of each key, and those rows are unioned with the readings before aggregating.
Each micro-batch only accesses state for its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import defaults
from gaugeline.defaults import ValueRange, YearRange
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import exact_large_sum, exact_sum, rounded_ratio
from gaugeline.operators.readings import filter_at_least, is_usable, within_years
from gaugeline.operators.stations import region_members
from gaugeline.plans.skew import fits_broadcast
from gaugeline.plans.workspace import checkpoint
from gaugeline.streaming.job import QueryPair, StreamJob

LATE_ROWS = "late_rows"
PEAKS = "peaks"

_MONTH_KEYS = ["year", "month"]
_STATION_DAY_KEYS = ["station", "obs_date"]
_SALT_BUCKETS_PER_STATION = 32


def _start_upsert_query(
    aggregated_df: DataFrame, keys: list[str], job: StreamJob
) -> StreamingQuery:
    return job.start_stateful(
        aggregated_df,
        lambda df, batch_id: job.result.upsert(df, keys, batch_id),
        "update",
    )


def _with_station_month_markers(readings: DataFrame) -> DataFrame:
    """Return ``year, month, station, value`` per reading, plus a null-valued marker row per new station-month."""
    keyed_df = readings.select(year_key(), month_key(), "station", "value")
    return keyed_df.unionByName(
        keyed_df.drop("value").dropDuplicates(), allowMissingColumns=True
    )


def _join_regions(stream: DataFrame, region_lists: DataFrame) -> DataFrame:
    """Join each row to every region its station belongs to.

    A stream's hot keys are not known in advance, so all stations are salted unless the lookup table is broadcast.
    """
    members_df = checkpoint(region_members(region_lists))
    if fits_broadcast(members_df):
        return stream.join(F.broadcast(members_df), "station")
    salted_df = stream.withColumn(
        "slice", F.pmod(F.hash(*_MONTH_KEYS), F.lit(_SALT_BUCKETS_PER_STATION))
    )
    replicated_df = members_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS_PER_STATION - 1)))
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), ["station", "slice"])


def track_monthly_counts(
    readings: DataFrame,
    job: StreamJob,
    threshold: float = defaults.WARM_THRESHOLD,
    years: YearRange | None = defaults.RECORD_YEARS,
) -> StreamingQuery:
    """Maintain ``year, month, reading_count, station_count`` for readings at or above the threshold."""
    marked_df = _with_station_month_markers(
        filter_at_least(within_years(readings, years), threshold)
    )
    counts_df = marked_df.groupBy(*_MONTH_KEYS).agg(
        F.count("value").alias("reading_count"),
        F.count_if(F.isnull("value")).alias("station_count"),
    )
    return _start_upsert_query(counts_df, _MONTH_KEYS, job)


def track_regional_precipitation(
    readings: DataFrame,
    region_lists: DataFrame,
    job: StreamJob,
    years: YearRange | None = defaults.PRECIPITATION_YEARS,
) -> StreamingQuery:
    """Maintain ``region_name, year, month, station_count, avgMonthlyPrecipitation`` for static station lists."""
    keys = ["region_name", *_MONTH_KEYS]
    station_count = F.count_if(F.isnull("value"))
    regional_df = _join_regions(
        _with_station_month_markers(within_years(readings, years)), region_lists
    )
    means_df = regional_df.groupBy(*keys).agg(
        station_count.alias("station_count"),
        rounded_ratio(exact_large_sum(F.col("value")), station_count).alias(
            "avgMonthlyPrecipitation"
        ),
    )
    return _start_upsert_query(means_df, keys, job)


def track_deduplicated_daily_totals(
    records: DataFrame, job: StreamJob, lateness_days: int = defaults.LATENESS_DAYS
) -> QueryPair:
    """Maintain ``station, obs_date, readings, daily_prec, late_rows``, deduplicating resent readings.

    Records are deduplicated on station, date, time and value. A record received more than
    ``lateness_days`` after its observation date is excluded from the totals and counted in
    ``late_rows``. A second query appends it to the job's ``late_rows`` table.
    """
    valid_df = records.filter(is_usable())
    is_late = F.datediff(F.col("received_at").cast("date"), "obs_date") > lateness_days
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as different keys.
    deduplicated_df = (
        valid_df.filter(~is_late)
        .select(*_STATION_DAY_KEYS, "obs_time", (F.col("value") + 0.0).alias("value"))
        .dropDuplicates()
    )
    combined_df = deduplicated_df.unionByName(
        valid_df.filter(is_late).select(*_STATION_DAY_KEYS), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy(*_STATION_DAY_KEYS).agg(
        F.count("value").alias("readings"),
        exact_sum(F.col("value")).alias("daily_prec"),
        F.count_if(F.isnull("value")).alias("late_rows"),
    )
    main_query = _start_upsert_query(totals_df, _STATION_DAY_KEYS, job)
    return QueryPair(
        main_query,
        job.start(
            valid_df.filter(is_late),
            job.table(LATE_ROWS).append,
            progress="late_progress",
        ),
    )


def track_stations_in_bands(
    temperature: DataFrame,
    precipitation: DataFrame,
    job: StreamJob,
    temp_band: ValueRange = defaults.TEMPERATURE_RANGE,
    prec_band: ValueRange = defaults.PRECIPITATION_RANGE,
) -> StreamingQuery:
    """Maintain the result of :func:`~gaugeline.operators.weather.stations_in_bands` with upserts and deletes.

    The state store holds the precipitation total per station-day and the maximum temperature per
    station. Only values that have reached the lower bound of their range can affect the result, and
    this small subset is stored in the job's ``peaks`` table. A negative correction can lower a peak,
    so a station is re-evaluated whenever one of its peaks changes.
    """
    # Temperature rows get a null obs_date in the union, so they aggregate to one row per station.
    temp_df = temperature.select("station", F.col("value").alias("degrees"))
    prec_df = precipitation.select(
        *_STATION_DAY_KEYS, F.col("value").alias("millimetres")
    )
    totals_df = (
        temp_df.unionByName(prec_df, allowMissingColumns=True)
        .groupBy(*_STATION_DAY_KEYS)
        .agg(
            exact_sum(F.col("millimetres")).alias("daily_prec"),
            exact_sum(F.greatest("millimetres", F.lit(0.0))).alias("uncorrected"),
            F.max("degrees").alias("max_temp"),
        )
    )
    candidates_df = totals_df.filter(
        (F.col("uncorrected") >= prec_band[0]) | (F.col("max_temp") >= temp_band[0])
    )
    in_bands = F.col("max_temp").between(*temp_band) & F.col("max_daily_prec").between(
        *prec_band
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        peaks_table = job.table(PEAKS)
        peaks_table.upsert(df, _STATION_DAY_KEYS, batch_id)
        affected_df = peaks_table.read().join(
            peaks_table.last_written().select("station"), "station", "left_semi"
        )
        max_aggs = F.max("daily_prec").alias("max_daily_prec"), F.max("max_temp").alias(
            "max_temp"
        )
        job.result.upsert(
            affected_df.groupBy("station").agg(*max_aggs),
            ["station"],
            batch_id,
            ~in_bands.eqNullSafe(True),
        )

    return job.start_stateful(
        candidates_df.drop("uncorrected"), write_batch, "update", PEAKS
    )
