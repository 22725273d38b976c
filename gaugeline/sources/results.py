"""Read and write results as directories of headerless, ``;``-delimited text files.

Results round-trip unchanged, except that a byte-order mark at the very start of a part file is dropped.
"""

import uuid
from typing import Literal, get_args

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gaugeline.options import require_choice
from gaugeline.sources.lines import SEPARATOR

# How to handle an existing output directory. Overwrite is excluded to protect published results.
SaveMode = Literal["errorifexists", "append", "ignore"]

# Fields may contain newlines, so files are not splittable. Small files preserve read parallelism.
ROWS_PER_FILE = 1_000_000

# Spark trims whitespace on write by default, which would merge IDs that differ only by a space.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _writer(df: DataFrame, mode: SaveMode) -> DataFrameWriter:
    require_choice("mode", mode, get_args(SaveMode))
    return df.write.mode(mode).options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)


def write_result(df: DataFrame, path: str, mode: SaveMode = "errorifexists") -> None:
    """Write one line per row. For a sorted DataFrame, part file names follow the sort order."""
    _writer(df, mode).csv(path)


def write_forecast(df: DataFrame, path: str, mode: SaveMode = "errorifexists") -> None:
    """Write predictions to one folder per kernel: ``path/kernel=sum`` and ``path/kernel=product``."""
    _writer(df, mode).partitionBy("kernel").csv(path)


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of either writer, in no guaranteed order. A malformed line fails the job."""
    # Override nullValue so quoted empty strings are not read as null. Unquoted empty fields are always null.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
