"""Helpers for building small DataFrames from literal rows and inspecting them."""

import datetime
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

READINGS_SCHEMA = "station string, obs_date date, obs_hour int, value double"
RECORDS_SCHEMA = "station string, obs_date date, obs_time string, value double, received_at timestamp_ntz"
STATIONS_SCHEMA = "station string, latitude double, longitude double"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Dates and timestamps may be ISO strings."""
    arrow_schema, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return pa.table(columns, schema=arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a readings DataFrame from ``(station, date, hour, value)`` rows. An omitted hour defaults to noon."""
    return make_df(
        spark,
        [row if len(row) == 4 else (*row[:2], 12, row[2]) for row in rows],
        READINGS_SCHEMA,
    )


def make_station_list_df(spark: SparkSession, *stations: str | None) -> DataFrame:
    return make_df(spark, [(station,) for station in stations], "station string")


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        collect_rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Return the total uncompressed bytes shuffled when ``df`` was collected."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
