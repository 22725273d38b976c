"""Validate delivered reading lines and upsert them into a table of current values.

``lines`` has a ``raw_line`` column and a unique ``line_id`` that increases with line order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dates import year_key
from gaugeline.functions.parsing import is_valid_time
from gaugeline.operators.readings import is_usable, collect_distinct_years
from gaugeline.plans.workspace import checkpoint
from gaugeline.sources.lines import (
    GOOD,
    READING_PARSE_ERRORS,
    SEPARATOR,
    BadLinePolicy,
    select_valid_lines,
    parse_reading_lines,
)
from gaugeline.sources.stored import StoredTable

_MERGE_KEYS = ["station", "obs_date", "obs_time"]
# Delivery number assigned to values loaded from the archive.
_ARCHIVE_DELIVERY_NUMBER = 0


def validate_files(
    lines: DataFrame,
    require_time: bool = True,
    group_cols: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Return each file's line count, bad-line counts by first parse error, ``first_bad_line`` and ``accepted`` flag."""
    verdict = F.col("verdict")
    return (
        parse_reading_lines(lines, require_time)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(verdict == error).alias(error)
                for error in READING_PARSE_ERRORS
            ),
            F.min(F.when(verdict != GOOD, F.col("line_id"))).alias("first_bad_line"),
            F.every(verdict == GOOD).alias("accepted"),
        )
    )


def init_current_values_table(records: DataFrame, table: StoredTable) -> None:
    """Initialise the table with the latest received value per station and timestamp, taking the highest on ties.

    The table is partitioned by ``year``. An already initialised table is left unchanged.

    The only shuffle range-partitions by date, which costs a sampling pass over the records. In return,
    each task writes to few year partitions, giving about one file per task instead of one per task and year.
    """
    valid_records = records.filter(is_usable() & is_valid_time(F.col("obs_time")))
    latest_value = F.max(F.struct("received_at", "value"))["value"].alias("value")
    partitioned = valid_records.repartitionByRange("obs_date", "station", "obs_time")
    current_values = partitioned.groupBy(*_MERGE_KEYS).agg(
        latest_value, F.lit(_ARCHIVE_DELIVERY_NUMBER).alias("delivery")
    )
    table.replace(
        current_values.select("*", year_key()), version=0, partition_by=["year"]
    )


def merge_delivery(
    lines: DataFrame, table: StoredTable, number: int, on_bad: BadLinePolicy = "fail"
) -> None:
    """Upsert a delivery into the table of current values, keeping the last line for each merge key.

    Delivery numbers start at 1. Merged deliveries are tracked in the table metadata and skipped on rerun.
    Deliveries may be merged in any order, because a lower ``delivery`` never overwrites a higher one.
    Only the delivered keys are written, and they are committed atomically.
    """
    if number <= _ARCHIVE_DELIVERY_NUMBER:
        raise ValueError(f"deliveries are numbered from 1, not {number!r}")
    merged_deliveries = table.notes().get("deliveries", [])
    if number in merged_deliveries:
        return
    parsed = parse_reading_lines(lines).withColumn(
        "obs_time", F.split_part("raw_line", F.lit(SEPARATOR), F.lit(3))
    )
    by_key = select_valid_lines(
        parsed, [*_MERGE_KEYS, "value", "line_id"], on_bad
    ).groupBy(*_MERGE_KEYS)
    updates = by_key.agg(
        F.max_by("value", "line_id").alias("value"), F.lit(number).alias("delivery")
    )
    updates = updates.select("*", year_key())
    if number < max(merged_deliveries, default=_ARCHIVE_DELIVERY_NUMBER):
        updates = checkpoint(updates)
        newer_rows = table.read().filter(
            F.col("year").isin(collect_distinct_years(updates))
            & (F.col("delivery") > number)
        )
        updates = updates.join(newer_rows, _MERGE_KEYS, "left_anti")
    metadata = {"deliveries": sorted([*merged_deliveries, number])}
    table.upsert(
        updates.hint("rebalance", "year"),
        [*_MERGE_KEYS, "year"],
        partition_by=["year"],
        notes=metadata,
    )


def read_merge_outcomes(table: StoredTable) -> DataFrame:
    """Return all current values with an ``outcome`` column describing the effect of the latest merge.

    The outcome is ``inserted``, ``updated`` or ``unchanged`` for keys the merge wrote, and ``kept`` for the
    rest. Unaffected year partitions are read without a join.
    """
    previous_version = table.previous_version()
    if previous_version is None:
        return table.read().select(
            *_MERGE_KEYS, "value", F.lit("inserted").alias("outcome")
        )
    previous_snapshot = table.read(previous_version)
    updates = table.last_written()
    is_affected_year = F.col("year").isin(collect_distinct_years(updates))
    old_value = F.col("before")
    new_value = F.col("delivered")
    joined = (
        previous_snapshot.filter(is_affected_year)
        .withColumnRenamed("value", "before")
        .join(
            updates.withColumnRenamed("value", "delivered").hint("shuffle_hash"),
            _MERGE_KEYS,
            "full",
        )
    )
    outcome = (
        F.when(new_value.isNull(), "kept")
        .when(old_value.isNull(), "inserted")
        .when(old_value == new_value, "unchanged")
        .otherwise("updated")
    )
    compared = joined.select(
        *_MERGE_KEYS,
        F.coalesce(new_value, old_value).alias("value"),
        outcome.alias("outcome"),
    )
    return compared.union(
        previous_snapshot.filter(~is_affected_year).select(
            *_MERGE_KEYS, "value", F.lit("kept")
        )
    )
