"""Run SQL against DataFrames registered as temporary views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in its session, replacing any view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query``.

    ``args`` are bound to ``:name`` parameter markers, never interpolated into the SQL string.
    """
    register_tables(tables)
    return spark.sql(query, args=args)
