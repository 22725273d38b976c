"""Tests that stored table writes are atomic, idempotent and never delete files."""

import shutil

import pytest
from pyspark.sql import functions as F

from gaugeline.sources import files
from gaugeline.sources.stored import StoredTable
from tests.support.files import stopped_at_commit
from tests.support.frames import make_df, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), max_folders=3)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, "key string, value bigint")


def test_upserts_update_and_delete_keys_across_compactions(table, pairs):
    expected = {}
    for changes in (
        {"a": 1, "b": 2, None: 3},
        {"a": 4},
        {"a": -1, None: 5},
        {"c": 6},
        {"a": 7, "b": -1},
        {},
    ):
        table.upsert(pairs(*changes.items()), ["key"], remove_where=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            pairs(*expected.items())
        )
    assert collect_sorted_rows(table.read(version=1)) == [(None, 3), ("a", 4), ("b", 2)]

    assert table.unused_folders()
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert dict(collect_sorted_rows(table.read())) == expected


def test_append_compaction_excludes_latest_write(table, pairs):
    for version in range(4):
        table.append(
            pairs(("a", 1)),
            version,
            lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]
    assert collect_sorted_rows(table.last_written()) == [("a", 1)]


def test_small_upserts_do_not_rewrite_large_base_files(spark, table, pairs):
    table.replace(
        spark.range(50_000).selectExpr("CAST(id AS STRING) AS key", "id AS value")
    )
    base_files = set(table.read().inputFiles())
    for key in "01234":
        table.upsert(pairs((key, -1)), ["key"], remove_where=F.col("value") < 0)
    assert base_files < set(table.read().inputFiles())
    assert tuple(table.read().agg(F.count("*"), F.min("value")).first()) == (49_995, 5)


def test_append_skips_duplicate_and_stale_versions(table, pairs):
    for version in (1, 1, 0):
        table.append(pairs(("a", version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_interrupted_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(("a", 1)))
    with stopped_at_commit(table.path, 1):
        table.replace(pairs(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("value", F.col("value") + 2))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_invalid_table_operations_raise(spark, table, pairs):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="keyed by"):
        table.append(pairs(("a", 2)))
    with pytest.raises(ValueError, match="holds"):
        table.upsert(pairs(("a", 2)).drop("value"), ["key"])


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.publish_text(spark, path, "först")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "först"
