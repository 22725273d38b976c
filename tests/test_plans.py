"""Tests for query plan properties that affect scalability: scans, shuffles and broadcasts."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gaugeline.forecasting.regression import FORECAST_TERMS, moment_sums
from gaugeline.forecasting.targets import forecast_targets
from gaugeline.plans import skew, workspace
from gaugeline.plans.components import connected_components
from gaugeline.plans.concurrent import map_concurrently
from gaugeline.plans.ranking import with_sort_position
from gaugeline.plans.requests import cross_join_requests
from gaugeline.plans.scratch import Scratch
from gaugeline.plans.skew import (
    fits_broadcast,
    join_summary,
    lookup_join,
    bloom_semi_join,
    salted_join,
)
from gaugeline.queries.catalog import all_queries
from gaugeline.sources import files
from gaugeline.sources.archive import Archive
from tests.support.compare import assert_same_rows, result_sql, run_duckdb
from tests.support.frames import make_df, get_query_plan, collect_sorted_rows

QUERIES = all_queries()


@pytest.fixture
def skewed(spark):
    """Return 30,000 fact rows, a third of them identical, and a lookup table with duplicate and null keys."""
    fact_value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    join_key = F.nullif(fact_value % 2000, F.lit(7))
    facts_df = spark.range(30_000, numPartitions=40).select(
        join_key.alias("key"), fact_value.alias("fact")
    )
    return facts_df, make_df(
        spark,
        [(key, str(key)) for key in [*range(1500), 0, 1, None]],
        "key int, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcast, how):
    facts_df, lookup_df = skewed
    assert collect_sorted_rows(
        salted_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_splits_hot_key_across_partitions(spark, skewed, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = lookup_join(*skewed, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        hot_key_counts = [
            row[1]
            for row in joined_df.groupBy("task")
            .agg(F.count_if(F.col("key") == 0))
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(hot_key_counts) < 0.5 * sum(hot_key_counts)


def test_join_summary_splits_hot_key_across_partitions(spark, skewed, no_broadcast):
    facts_df, _ = skewed
    aqe_settings = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    aqe_settings += ["skewJoin.skewedPartitionFactor"]
    for name in aqe_settings:
        spark.conf.set(f"spark.sql.adaptive.{name}", "1")
    try:
        joined_df = join_summary(
            facts_df.withColumn("noise", F.rand(0)),
            facts_df.groupBy("key").count(),
            "key",
        )
        hot_key_counts = Counter(
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
            if row.key == 0
        )
    finally:
        for name in aqe_settings:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    assert max(hot_key_counts.values()) < 0.5 * hot_key_counts.total()


def test_fits_broadcast_checks_size_in_bytes(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(2_000_000))
    assert not fits_broadcast(
        spark.range(1000).select(F.repeat(F.lit("x"), 20_000).alias("name"))
    )


def test_sort_positions_are_consecutive_across_partitions(spark):
    unsorted_df = spark.range(10_000).select(
        (F.col("id") * 7919 % 10_000).alias("value")
    )
    numbered_df = with_sort_position(
        unsorted_df.repartitionByRange(7, "value").sortWithinPartitions("value")
    )
    assert "SinglePartition" not in get_query_plan(numbered_df)
    assert numbered_df.filter("sort_pos = value + 1").count() == 10_000


def test_cross_join_requests_covers_all_batches(spark):
    joined_df = cross_join_requests(
        spark.range(3), spark.range(10).toDF("request"), batch_size=4
    )
    assert collect_sorted_rows(joined_df) == [
        (row, request) for row in range(3) for request in range(10)
    ]


@pytest.mark.parametrize("name", ["daily cycle", "regression", "targets"])
def test_readings_are_aggregated_before_station_join(
    spark, sample_archive, no_broadcast, monkeypatch, name
):
    class NoReadingsScanSalt(skew.Salt):
        def __init__(self, facts, keys):
            assert (
                "value" not in facts.columns
            ), "the readings were scanned to count their keys"
            super().__init__(facts, keys)

    monkeypatch.setattr(skew, "Salt", NoReadingsScanSalt)
    archive = Archive(spark, sample_archive)
    input_dfs = archive.temperature(), archive.stations()
    result_df = {
        "daily cycle": lambda: QUERIES["local_daily_cycle"](spark, sample_archive),
        "regression": lambda: moment_sums(*input_dfs, list(FORECAST_TERMS.values())),
        "targets": lambda: forecast_targets(
            *input_dfs, archive.table("forecast_targets")
        ),
    }[name]()
    plan_above_scan, _ = re.split(
        r"FileScan parquet \[[^]]*temp_c", get_query_plan(result_df)
    )
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange")[2]
    assert re.search("partial_sum|partial_avg|MapInArrow weigh_days", pre_shuffle_plan)
    assert name != "targets" or re.search(r"obs_date#\d+ < \d{4}-", pre_shuffle_plan)


def test_published_ranking_is_not_sorted_again(spark, sample_archive):
    assert not re.search(
        "Sort|Exchange",
        get_query_plan(QUERIES["monthly_mean_temperature"](spark, sample_archive)),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    true_positives_df, false_positives_df = (
        bloom_semi_join(spark.range(n, n + 50_000), spark.range(50_000), "id")
        for n in (0, 50_000)
    )
    assert true_positives_df.count() == 50_000
    assert false_positives_df.count() < 50


def test_connected_components_of_long_random_path_and_large_star(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(60, 999)),
        (5, 5),
    ]
    with Scratch(spark, "test") as scratch:
        components_df = connected_components(
            make_df(spark, edges, "a bigint, b bigint"), scratch
        )
        assert collect_sorted_rows(components_df) == [
            (node, 0 if node < 60 else 60)
            for node in range(1000)
            if node not in (0, 60)
        ]
        [scratch_file, *_] = components_df.inputFiles()
    assert not files.exists(spark, scratch_file)


def test_scan_pushes_down_year_filters_and_prunes_unused_columns(
    spark, sample_archive, capsys
):
    QUERIES["distinct_station_months"](spark, sample_archive).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(obs_date,1950-01-01), LessThanOrEqual(obs_date,2014-12-31)"
        in plan
    )
    assert "ReadSchema: struct<station:string,obs_date:date,temp_c:double>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "join_station_list",
        "export_region_readings",
        "forecast_history_weights",
        "forecast_many_targets",
        "nearest_reporting_stations",
        "regional_monthly_precipitation",
        "repeated_readings",
        "fill_missing_temperatures",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, sample_archive, no_broadcast, name
):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, sample_archive).toArrow(),
        run_duckdb(result_sql(query), sample_archive),
    )


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_shared_checkpoint_dir_is_required_outside_local_mode():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert workspace.fresh_folder(cluster_session, "x").startswith(
        "hdfs:///shared/gaugeline/x-"
    )
    local_session = make_stub_session("local[2]", None)
    assert workspace.get_checkpoint_dir(local_session) == workspace.get_checkpoint_dir(
        local_session
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(make_stub_session(master, None))


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "climate")
    try:
        assert map_concurrently(spark, context.getLocalProperty, ["team", "team"]) == [
            "climate",
            "climate",
        ]
    finally:
        context.setLocalProperty("team", None)
