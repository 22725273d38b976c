"""Incrementally maintain a table of monthly precipitation totals per station.

The schema is ``station, year, month, monthly_prec, readings, last_load``, partitioned by ``year``.
Late-arriving readings are added to their observation month. A load reads only the affected year
partitions and writes only the affected station-months. Populate a table with either
:func:`apply_load` or :func:`refresh_monthly_totals`, not both.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import exact_sum
from gaugeline.operators.readings import is_usable, collect_distinct_years
from gaugeline.plans.workspace import checkpoint
from gaugeline.sources.stored import StoredTable

_MERGE_KEYS = ["station", "year", "month"]


def _aggregate_monthly_totals(
    readings: DataFrame, load_number: int, *extra_aggs: Column
) -> DataFrame:
    return readings.groupBy("station", year_key(), month_key()).agg(
        exact_sum(F.col("value")).alias("monthly_prec"),
        F.count("*").alias("readings"),
        F.lit(load_number).alias("last_load"),
        *extra_aggs,
    )


def _upsert_totals(totals: DataFrame, table: StoredTable, metadata: dict) -> None:
    if table.version() is not None:
        existing = (
            table.read()
            .filter(F.col("year").isin(collect_distinct_years(totals)))
            .join(totals, _MERGE_KEYS, "left_semi")
        )
        totals = (
            totals.unionByName(existing)
            .groupBy(*_MERGE_KEYS)
            .agg(
                exact_sum(F.col("monthly_prec")).alias("monthly_prec"),
                F.sum("readings").alias("readings"),
                F.max("last_load").alias("last_load"),
            )
        )
    table.upsert(
        totals.hint("rebalance", "year"),
        _MERGE_KEYS,
        len(metadata["loads"]),
        partition_by=["year"],
        notes=metadata,
    )


def apply_load(readings: DataFrame, table: StoredTable, load_number: int) -> None:
    """Add a load of readings to the totals. Loads may arrive in any order; already applied loads are skipped."""
    applied_loads = table.notes().get("loads", [])
    if load_number not in applied_loads:
        _upsert_totals(
            checkpoint(_aggregate_monthly_totals(readings, load_number)),
            table,
            {"loads": [*applied_loads, load_number]},
        )


def refresh_monthly_totals(
    records: DataFrame,
    table: StoredTable,
    cutoffs: Sequence[datetime.date] = (),
    catch_up: bool = False,
) -> None:
    """Apply archive records as incremental loads 1, 2, ..., each ending at an exclusive ``received_at`` cutoff.

    With ``catch_up``, a final load takes all remaining records. The table metadata stores the last
    processed cutoff and a watermark (the latest ``received_at`` loaded). Every load starts strictly after
    the watermark, so a rerun counts each record once, even with different cutoffs or newly received records.
    """
    received_at = F.col("received_at")
    for cutoff in [*map(str, sorted(cutoffs)), *([None] if catch_up else [])]:
        metadata = {"loads": [], "cutoff": "", "newest": None} | table.notes()
        if cutoff and cutoff <= metadata["cutoff"]:
            continue
        load_records = records.filter(is_usable())
        load_number = len(metadata["loads"]) + 1
        if metadata["newest"]:
            load_records = load_records.filter(
                received_at > F.lit(metadata["newest"]).cast("timestamp_ntz")
            )
        if cutoff:
            load_records = load_records.filter(
                received_at < F.lit(cutoff).cast("timestamp_ntz")
            )
        totals = checkpoint(
            _aggregate_monthly_totals(
                load_records, load_number, F.max(received_at).alias("newest")
            )
        )
        new_watermark = totals.agg(F.max("newest").cast("string")).first()[0]
        if new_watermark or cutoff or load_number == 1:
            progress = {
                "cutoff": cutoff or metadata["cutoff"],
                "newest": new_watermark or metadata["newest"],
            }
            _upsert_totals(
                totals.drop("newest"),
                table,
                {"loads": [*metadata["loads"], load_number], **progress},
            )
