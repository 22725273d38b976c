"""Intermediate Parquet tables on shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.workspace import fresh_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained for use after the calling operator returns."""
    return _write_and_reload(df, fresh_folder(df.sparkSession, label))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    Intended for a sequence of materialized tables that do not reuse each other's shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """Context manager that stores an operator's temporary tables in a unique directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = fresh_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table and read it back to avoid recomputation."""
        return _write_and_reload(df, f"{self._folder}/{next(self._numbers)}")
