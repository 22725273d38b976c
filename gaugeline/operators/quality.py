"""Data quality operators for archive records: coverage, duplicate detection and missing-value imputation."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.dates import hour_distance
from gaugeline.functions.kernels import gaussian
from gaugeline.functions.numbers import is_finite, zero_if_tiny
from gaugeline.functions.parsing import is_valid_time, parse_hour
from gaugeline.operators.readings import is_usable
from gaugeline.options import require_positive
from gaugeline.plans.batches import coalesce_batches
from gaugeline.plans.skew import lookup_join, shuffle_partitions
from gaugeline.plans.workspace import checkpoint

# Days per block. Each block's observed days are stored as a bitmap in a positive 64-bit integer.
_BLOCK_DAYS = 63

_PACK_BATCH_ROWS = 2**17
_ROWS_PER_BUCKET = 2**19
_PACKED_COLUMNS = ("obs_date", "obs_time", "value", "received_at")


def _coverage_by_block(records: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute coverage statistics per series and block of days. Unusable rows are grouped under a null ``block``."""
    day = F.when(is_usable(), F.unix_date("obs_date"))
    offset = F.pmod(day, F.lit(_BLOCK_DAYS))
    blocks = records.groupBy(
        *series_keys, F.date_from_unix_date(day - offset).alias("block")
    ).agg(
        F.count("*").alias("rows"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), offset)).alias(
            "bits"
        ),
    )
    # The binary string runs from the block's last observed day back to its start.
    bit_string = F.bin("bits")
    observed_span = F.rtrim(bit_string, F.lit("0"))
    return blocks.withColumns(
        {
            "first_day": F.date_add(
                "block", F.length(bit_string) - F.length(observed_span)
            ),
            "last_day": F.date_add("block", F.length(bit_string) - 1),
            "inner_gap": F.array_max(
                F.transform(F.split(observed_span, "1"), F.length)
            ),
        }
    )


def station_coverage(
    records: DataFrame, stations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each station's total and usable row counts, usable date range, observed days and ``registered`` flag.

    ``longest_gap`` is the longest run of days without a usable row between two observed days.
    """
    series_keys = [*by, "station"]
    blocks = _coverage_by_block(
        records.filter(F.col("station").isNotNull()), series_keys
    )
    previous_day = F.lag("last_day").over(
        Window.partitionBy("station", *by).orderBy("block")
    )
    by_series = blocks.withColumn(
        "outer_gap", F.datediff("first_day", previous_day) - 1
    ).groupBy(*series_keys)
    coverage = by_series.agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("block").isNull(), 0).otherwise(F.col("rows"))).alias(
            "usable_rows"
        ),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(F.coalesce(F.bit_count("bits"), F.lit(0))).alias("observed_days"),
        F.max(F.greatest("inner_gap", "outer_gap", F.lit(0)))
        .cast("long")
        .alias("longest_gap"),
    )
    known_stations = (
        stations.select("station").distinct().withColumn("known", F.lit(True))
    )
    registered = F.col("known").isNotNull().alias("registered")
    return coverage.join(known_stations, "station", "left").select(
        *coverage.columns, registered
    )


def _duplicate_masks(
    series_hashes: np.ndarray, dates: pa.Array, times: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flag duplicates by a fingerprint of series hash, date and time.

    Returns two masks: all rows that share a fingerprint, and those rows excluding each first occurrence.
    """
    days = dates.cast(pa.int32()).to_numpy().astype(np.int64)
    fingerprints = (
        series_hashes + (days << 32) + times.dictionary_encode().indices.to_numpy()
    )
    order, (has_later_copy, is_extra_copy) = np.argsort(
        fingerprints, kind="stable"
    ), np.zeros((2, len(series_hashes)), bool)
    ties = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    has_later_copy[order[ties]] = is_extra_copy[order[ties + 1]] = True
    return has_later_copy | is_extra_copy, is_extra_copy


def _pack_records(
    keys: Sequence[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of records into one row of arrays per series and bucket.

    Duplicates found within a batch are flagged as ``known``. The first copy stays in its bucket and the
    rest are salted into a random bucket, so a heavily duplicated key does not skew a single task.
    """
    rng = np.random.default_rng(TaskContext.get().partitionId())
    list_cols = [*_PACKED_COLUMNS, "known"]
    for batch in coalesce_batches(batches, _PACK_BATCH_ROWS):
        is_duplicate, is_extra_copy = _duplicate_masks(
            batch["series"].to_numpy(), batch["obs_date"], batch["obs_time"]
        )
        bucket = (
            batch["bucket"].to_numpy() + is_extra_copy * rng.integers(buckets)
        ) % buckets
        salted = (
            pa.table(batch)
            .drop_columns("bucket")
            .append_column("bucket", [bucket])
            .append_column("known", [is_duplicate])
        )
        packs = salted.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in list_cols]
        )
        yield from packs.rename_columns(
            {f"{name}_list": name for name in list_cols}
        ).select([*keys, *list_cols]).to_batches()


def _unpack_duplicates(labels: Sequence[str], packs: pa.Table) -> pa.Table:
    pack_indices = np.repeat(
        np.arange(len(packs)), pc.list_value_length(packs["known"]).to_numpy()
    )
    rows = pa.record_batch(
        {
            name: pc.list_flatten(packs[name]).combine_chunks()
            for name in _PACKED_COLUMNS
        }
    )
    is_duplicate, _ = _duplicate_masks(
        packs["series"].to_numpy()[pack_indices], rows["obs_date"], rows["obs_time"]
    )
    is_duplicate |= pc.list_flatten(packs["known"]).to_numpy()
    columns = [
        *packs.select(labels).take(pack_indices[is_duplicate]).columns,
        *rows.filter(is_duplicate).columns,
    ]
    return pa.table(columns, [*labels, *_PACKED_COLUMNS])


def _find_duplicate_candidates(
    records: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return all usable records that share a series, date and time, plus any fingerprint collisions."""
    buckets = max(
        shuffle_partitions(records.sparkSession), records.count() // _ROWS_PER_BUCKET
    )
    labels = {f"label_{index}": F.col(name) for index, name in enumerate(series_keys)}
    # Include the seconds in the hash to bound the rows that a high-frequency station sends to one bucket.
    bucket_hash = F.xxhash64(
        *series_keys, F.trunc("obs_date", "month"), F.substr("obs_time", F.lit(6))
    )
    bucketed = records.filter(is_usable() & F.col("obs_time").isNotNull()).select(
        *(column.alias(name) for name, column in labels.items()),
        F.xxhash64(*series_keys).alias("series"),
        F.pmod(bucket_hash, F.lit(buckets)).alias("bucket"),
        *_PACKED_COLUMNS,
    )
    keys = [*labels, "series", "bucket"]
    schema_template = bucketed.select(
        *keys,
        *(F.array(name).alias(name) for name in _PACKED_COLUMNS),
        F.lit([True]).alias("known"),
    )
    packs = bucketed.mapInArrow(
        partial(_pack_records, keys, buckets), schema_template.schema.toNullable()
    )
    unpack = partial(_unpack_duplicates, list(labels))
    schema = bucketed.select(*labels, *_PACKED_COLUMNS).schema.toNullable()
    candidates = (
        packs.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda packs: unpack(packs), schema)
    )
    return candidates.toDF(*series_keys, *_PACKED_COLUMNS)


def repeated_readings(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the timestamps a station reported more than once, with the number of ``copies`` and value statistics.

    ``latest_value`` is the most recently received value, with ties going to the highest. Times are
    compared as strings.

    Records are packed by station and month and shuffled once, with a bucket count that scales with the
    row count. Duplicates are rare, so 64-bit fingerprints filter out most records in each bucket. The
    remaining candidates are compared on the full key, which removes false positives from collisions.
    """
    reading_keys = [*by, "station", "obs_date", "obs_time"]
    by_value = _find_duplicate_candidates(records, [*by, "station"]).groupBy(
        *reading_keys, "value"
    )
    value_counts = by_value.agg(
        F.count("*").alias("copies"), F.max("received_at").alias("received_at")
    )
    summary = value_counts.groupBy(*reading_keys).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_values"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
        F.max(F.struct("received_at", "value"))["value"].alias("latest_value"),
    )
    return summary.filter(F.col("copies") > 1)


def fill_missing_values(
    records: DataFrame, radius_days: int = 3, h_date: float = 2.0, h_time: float = 5.0
) -> DataFrame:
    """Impute a value for each timestamp recorded with a null or non-finite value.

    Returns ``station, obs_date, obs_time, donors, estimate``. Donors are the same station's readings up
    to ``radius_days`` before or after, weighted by Gaussian kernels over the day offset and the hour of
    day. The estimate is null if there are no donors.

    Donors are filtered to days within ``radius_days`` of a gap and pre-aggregated by hour, so each gap
    joins to at most 24 rows per day in its window.
    """
    require_positive("h_date", h_date)
    require_positive("h_time", h_time)
    hour_keys = ["station", "obs_date", "obs_hour"]
    donor_keys = ["station", "donor_date"]
    parsed = records.dropna(subset=["station", "obs_date"]).withColumn(
        "obs_hour", parse_hour(F.col("obs_time"))
    )
    has_time = is_valid_time(F.col("obs_time"))
    has_value = F.coalesce(is_finite(F.col("value")), F.lit(False))

    # An hour has 3,600 valid times, which bounds the size of collect_set.
    gaps = checkpoint(
        parsed.filter(~has_value & has_time)
        .groupBy(*hour_keys)
        .agg(F.collect_set("obs_time").alias("times"))
    )
    day_offset = F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days))).alias(
        "days_apart"
    )
    donor_dates = gaps.select(*hour_keys, day_offset).withColumn(
        "donor_date", F.date_add("obs_date", "days_apart")
    )
    readings = (
        parsed.filter(has_value & has_time)
        .select(*hour_keys, "value")
        .toDF(*donor_keys, "donor_hour", "value")
    )
    donor_readings = lookup_join(
        readings, donor_dates.select(*donor_keys).distinct(), donor_keys, "left_semi"
    )
    donors = donor_readings.groupBy(*donor_keys, "donor_hour").agg(
        F.count("*").alias("readings"), F.sum("value").alias("total")
    )

    hours_apart = hour_distance(F.col("obs_hour"), F.col("donor_hour"))
    weight = gaussian(F.col("days_apart"), h_date) * gaussian(hours_apart, h_time)
    estimate = F.try_divide(
        F.sum(weight * F.col("total")), F.sum(weight * F.col("readings"))
    )
    by_hour = donor_dates.join(donors, donor_keys).groupBy(*hour_keys)
    estimates = by_hour.agg(
        F.sum("readings").alias("donors"), zero_if_tiny(estimate).alias("estimate")
    )
    return gaps.join(estimates, hour_keys, "left").select(
        "station",
        "obs_date",
        F.explode("times").alias("obs_time"),
        F.coalesce("donors", F.lit(0)).alias("donors"),
        "estimate",
    )
