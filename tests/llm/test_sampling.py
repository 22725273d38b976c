"""Tests that training samples are bounded in size and deterministic."""

import pytest
from pyspark.sql import functions as F

from gaugeline.llm.sampling import bounded_sample
from tests.support.frames import collect_sorted_rows


@pytest.mark.parametrize("count", [0, 30, 20_000])
def test_samples_rows_with_smallest_hashes(spark, count):
    expected_df = spark.range(count).orderBy(F.xxhash64("id")).limit(50)
    assert collect_sorted_rows(
        bounded_sample(spark.range(count, numPartitions=7), 50, "id")
    ) == collect_sorted_rows(expected_df)
