"""Tests that jobs tolerate task retries and run without this package installed on the executors."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugeline.plans.ranking import with_sort_position
from gaugeline.plans.skew import salted_join
from gaugeline.sources.stored import StoredTable

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from gaugeline.queries import climatology, models

settings = {"spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
for query in (climatology.monthly_temperature_map, models.forecast_backtest):
    assert query(spark, sys.argv[2]).count() > 0
"""


def test_task_code_is_shipped_with_the_job(sample_archive, tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(__file__).parent.parent),
        sample_archive,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]


@pytest.fixture
def unreliable_rows(spark):
    """Return a 40,000-row range whose tasks fail partway through their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failed by the test")

    return spark.range(40_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, unreliable_rows, no_broadcast, tmp_path
):
    fact_df = unreliable_rows.withColumn("key", F.col("id") % 3)
    joined_df = salted_join(fact_df, spark.range(3).toDF("key"), ["key"])
    assert (
        with_sort_position(joined_df.orderBy("id")).filter("sort_pos = id + 1").count()
        == 40_000
    )

    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(unreliable_rows)
    assert table.read().count() == table.read().distinct().count() == 40_000
