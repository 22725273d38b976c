"""Calendar grouping keys and day and hour distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
HOURS_PER_DAY = 24
ALL_HOURS = range(HOURS_PER_DAY)


def year_key(date_col: str = "obs_date") -> Column:
    """Return the ``year`` grouping key."""
    return F.year(date_col).cast("long").alias("year")


def month_key(date_col: str = "obs_date") -> Column:
    """Return the ``month`` grouping key, from 1 to 12."""
    return F.month(date_col).cast("long").alias("month")


def period_label(year: Column, month: Column | None = None) -> Column:
    """Format a period as ``YYYY``, or as ``YYYY-MM`` if ``month`` is given."""
    label = F.when(year.between(0, 999), F.lpad(year.cast("string"), 4, "0")).otherwise(
        year.cast("string")
    )
    if month is None:
        return label
    return F.concat(label, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def circular_distance(distance: Column, period: int) -> Column:
    """Return the smaller of ``distance`` and the wraparound distance on a cycle of length ``period``."""
    return F.least(distance, period - distance)


def day_distance(first: Column, second: Column, circular: bool = False) -> Column:
    """Return the number of days between two dates, modulo 365.

    With ``circular``, the distance wraps around the year, so dates 364 days apart have a distance of 1.
    """
    days = F.abs(F.datediff(first, second)) % DAYS_PER_YEAR
    return circular_distance(days, DAYS_PER_YEAR) if circular else days


def hour_distance(first: Column, second: Column) -> Column:
    """Return the circular distance between two hours of the day, from 0 to 12."""
    return circular_distance(F.abs(first - second), HOURS_PER_DAY)
