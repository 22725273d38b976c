"""Parse delivered text lines into typed rows.

Fields are delimited by ``;``. There is no header or quote handling, and extra trailing fields are
ignored. Every function takes a batch or streaming DataFrame with a ``raw_line`` column.
Lines are split manually because Spark's CSV reader skips blank lines and does not report why a
line was rejected.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

from gaugeline.functions.geo import Point, is_on_globe
from gaugeline.functions.parsing import parse_date, parse_hour, parse_number
from gaugeline.options import require_choice

BadLinePolicy = Literal["fail", "drop"]

SEPARATOR = ";"
GOOD = "good"
READING_PARSE_ERRORS = ("too_short", "no_station", "bad_date", "bad_time", "bad_number")

READING_SCHEMA = (
    StructType()
    .add("station", StringType())
    .add("obs_date", DateType())
    .add("obs_hour", IntegerType())
    .add("value", DoubleType())
)
REGISTER_SCHEMA = (
    StructType()
    .add("station", StringType())
    .add("station_name", StringType())
    .add("height_m", DoubleType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
)
STATION_LIST_SCHEMA = (
    StructType().add("station", StringType()).add("station_name", StringType())
)

_FIELD_PARSERS = {
    StringType(): lambda text: F.when(text != "", text),
    DateType(): parse_date,
    IntegerType(): parse_hour,
    DoubleType(): parse_number,
}


def _with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's fields (null if empty or unparseable) and a ``_short`` flag for lines with too few fields."""
    tokens = F.col("_texts")
    fields = {
        field.name: _FIELD_PARSERS[field.dataType](F.get(tokens, index))
        for index, field in enumerate(schema)
    }
    fields["_short"] = F.size(tokens) < len(schema)
    parsed = lines.withColumn(
        "_texts", F.split("raw_line", SEPARATOR, len(schema) + 1)
    ).withColumns(fields)
    # The generator blocks predicate pushdown, so the fields are computed once. With plain columns,
    # each downstream filter would split and parse the line again for every field it references.
    return parsed.select(*lines.columns, F.inline(F.array(F.struct(*fields))))


def _with_verdict(parsed: DataFrame, error_conditions: dict[str, Column]) -> DataFrame:
    """Add a ``verdict`` column with the line's first validation error, or ``good`` if there is none."""
    verdict = F.when(F.col("_short"), "too_short").when(
        F.col("station").isNull(), "no_station"
    )
    for error_code, condition in error_conditions.items():
        verdict = verdict.when(condition, error_code)
    return parsed.withColumn("verdict", verdict.otherwise(GOOD)).drop("_short")


def parse_reading_lines(lines: DataFrame, require_time: bool = True) -> DataFrame:
    """Parse ``station;YYYY-MM-DD;HH:MM:SS;value`` lines, adding typed columns and a ``verdict``.

    If ``require_time`` is False, an unparseable time yields a null hour and is not an error.
    """
    error_conditions = {
        "bad_date": F.col("obs_date").isNull(),
        "bad_time": F.col("obs_hour").isNull() & F.lit(require_time),
        "bad_number": F.col("value").isNull(),
    }
    return _with_verdict(_with_fields(lines, READING_SCHEMA), error_conditions)


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Parse ``station;name;height;latitude;longitude`` lines, adding typed columns and a ``verdict``."""
    has_valid_coords = F.coalesce(is_on_globe(Point.columns()), F.lit(False))
    return _with_verdict(
        _with_fields(lines, REGISTER_SCHEMA), {"bad_position": ~has_valid_coords}
    )


def parse_station_list_lines(lines: DataFrame) -> DataFrame:
    """Parse ``station;name`` lines into columns. The name is optional; lines without an ID are dropped."""
    entries = _with_fields(lines, STATION_LIST_SCHEMA).filter(
        F.col("station").isNotNull()
    )
    return entries.drop("raw_line", "_short")


def select_valid_lines(
    parsed: DataFrame, columns: Sequence[str], on_bad: BadLinePolicy
) -> DataFrame:
    """Select ``columns`` from valid lines. Invalid lines are dropped or fail the job, depending on ``on_bad``."""
    require_choice("on_bad", on_bad, ("fail", "drop"))
    is_valid = F.col("verdict") == GOOD
    if on_bad == "drop":
        return parsed.filter(is_valid).select(*columns)
    # Validate inside a generator so a pushed-down filter cannot discard an invalid line before the check.
    failure = F.raise_error(F.format_string("Bad line (%s): %s", "verdict", "raw_line"))
    return parsed.select(
        F.inline(F.when(is_valid, F.array(F.struct(*columns))).otherwise(failure))
    )


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that :func:`select_valid_lines` rejects."""
    return parsed.filter(F.col("verdict") != GOOD)
