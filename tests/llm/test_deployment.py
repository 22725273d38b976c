"""Deployment tests: corpus operators must tolerate task retries and not require this package on executors."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from gaugeline.llm.boilerplate import drop_boilerplate_lines
from gaugeline.llm.near_duplicates import drop_near_duplicates
from tests.llm.support import documents, add_word_suffixes, prose
from tests.support.frames import collect_sorted_rows

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from gaugeline.llm import queries

settings = {"spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
for query in (queries.token_digests, queries.page_main_texts, queries.benchmark_contamination):
    assert query(spark, sys.argv[2]).collect()
"""


def test_task_retries_do_not_lose_or_duplicate_rows(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failed by the test")

    docs = documents(
        spark,
        [
            f"menu\n{add_word_suffixes(prose(n // 2, 100), *[50] * (n % 2))}"
            for n in range(40)
        ],
    ).coalesce(2)
    cleaned_df = drop_near_duplicates(
        drop_boilerplate_lines(docs.mapInArrow(fail_first_attempt, docs.schema))
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (n, prose(n // 2, 100)) for n in range(0, 40, 2)
    ]
