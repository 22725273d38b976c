"""Strict parsers for text fields. Each returns null for invalid input.

Spark's casts alone are too permissive for raw input files: they accept ``2014-06`` as a date and
``NaN`` or ``1d`` as a number.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.dates import ALL_HOURS

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_FULL_HOURS = [f"{hour:02d}:00:00" for hour in ALL_HOURS]


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_valid_time(text: Column) -> Column:
    """Check for a time in strict ``HH:MM:SS`` format, from ``00:00:00`` to ``23:59:59``."""
    # Most readings are taken on the hour, and a set lookup is far cheaper than the regex.
    return text.isin(_FULL_HOURS) | text.rlike(_TIME_PATTERN)


def parse_hour(text: Column) -> Column:
    """Extract the hour from a valid time string."""
    return F.when(is_valid_time(text), F.substring(text, 1, 2).cast("int"))


def parse_second_of_day(text: Column) -> Column:
    """Convert a valid time string to seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(is_valid_time(text), (hours * 60 + minutes) * 60 + seconds)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII number with an optional sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    # Referencing the cast twice in the condition makes Spark evaluate it once and reuse it for the result.
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (number > -math.inf) & (number < math.inf), number
    )
