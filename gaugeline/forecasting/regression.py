"""Linear regression of temperature on location, season and hour, reducing the history to a few coefficients."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.defaults import TARGET_DATE, TARGET_LATITUDE, TARGET_LONGITUDE
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.readings import history_until
from gaugeline.operators.stations import station_positions
from gaugeline.plans.requests import literal_table

_LATITUDE_OFFSET_SQL = f"(latitude - {TARGET_LATITUDE}D)"
_SEASON_ANGLE_SQL = "(2 * pi() * dayofyear(obs_date) / 365)"
_HOUR_ANGLE_SQL = "(2 * pi() * obs_hour / 24)"
_HAS_HEIGHT_SQL = "height_m BETWEEN -500 AND 9000"


class Term(NamedTuple):
    """A regression term: the product of a station SQL expression and a reading SQL expression."""

    place: str = "1D"
    time: str = "1D"


BASIC_TERMS = {
    "intercept": Term(),
    "latitude": Term(place=_LATITUDE_OFFSET_SQL),
    "longitude": Term(place=f"longitude - {TARGET_LONGITUDE}D"),
    "season_sin": Term(time=f"sin({_SEASON_ANGLE_SQL})"),
    "season_cos": Term(time=f"cos({_SEASON_ANGLE_SQL})"),
    "hour_sin": Term(time=f"sin({_HOUR_ANGLE_SQL})"),
    "hour_cos": Term(time=f"cos({_HOUR_ANGLE_SQL})"),
}

# Adds terms for cooling with elevation and for stronger seasonality at higher latitudes.
FORECAST_TERMS = {
    **BASIC_TERMS,
    "height": Term(place=f"IF({_HAS_HEIGHT_SQL}, height_m / 100, 0D)"),
    "height_unknown": Term(place=f"IF({_HAS_HEIGHT_SQL}, 0D, 1D)"),
    "latitude_season_sin": Term(_LATITUDE_OFFSET_SQL, f"sin({_SEASON_ANGLE_SQL})"),
    "latitude_season_cos": Term(_LATITUDE_OFFSET_SQL, f"cos({_SEASON_ANGLE_SQL})"),
}

_MODEL_SCHEMA = "term string, expression string, coefficient double"
# Singular values below this fraction of the largest are rounding noise from linearly dependent terms.
_RANK_CUTOFF = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """Named SQL expressions and their coefficients. Coefficients are None if the training set was empty."""

    terms: Mapping[str, str]
    coefficients: Mapping[str, float | None]

    def prediction(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = sorted(self.terms.items())
        weighted_terms = (
            F.lit(self.coefficients[name]).cast("double") * F.expr(expression)
            for name, expression in terms
        )
        return sum(weighted_terms, F.lit(0.0))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``term, expression, coefficient``."""
        rows = [
            (name, expression, self.coefficients[name])
            for name, expression in self.terms.items()
        ]
        return literal_table(spark, rows, _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model. Its terms are executed as SQL, so only load trusted models."""
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        return cls(
            {row.term: row.expression for row in rows},
            {row.term: row.coefficient for row in rows},
        )


def moment_sums(
    readings: DataFrame, stations: DataFrame, terms: Sequence[Term]
) -> DataFrame:
    """Sum each pairwise product of terms over all readings with a known station position.

    Returns one row, in upper-triangle order. Location factors are constant per station, so the time
    factors are pre-aggregated and only one row per station is joined to the station table.
    """
    time_exprs = sorted({term.time for term in terms})
    factors = readings.selectExpr(
        "station", *(f"{expr} AS t{index}" for index, expr in enumerate(time_exprs))
    )
    pairs = combinations_with_replacement(range(len(time_exprs)), 2)
    station_sums = factors.groupBy("station").agg(
        *(F.expr(f"sum(t{i} * t{j}) AS t{i}_{j}") for i, j in pairs)
    )

    def build_moment_sql(first: Term, second: Term) -> str:
        i, j = sorted([time_exprs.index(first.time), time_exprs.index(second.time)])
        return f"sum(({first.place}) * ({second.place}) * t{i}_{j})"

    joined = station_sums.join(station_positions(stations, "height_m"), "station")
    return joined.selectExpr(
        *(build_moment_sql(*pair) for pair in combinations_with_replacement(terms, 2))
    )


def fit_temperature_model(
    temperature: DataFrame,
    stations: DataFrame,
    cutoff_date: datetime.date = TARGET_DATE,
    terms: Mapping[str, Term] = BASIC_TERMS,
    penalty: float = 0.0,
) -> LinearModel:
    """Fit a linear model to the readings before ``cutoff_date`` by solving the normal equations.

    Readings without an hour or a station position are excluded. Linearly dependent terms get the
    minimum-norm solution. The ridge ``penalty`` is relative to the mean squared error and applies
    to every term except the intercept.
    """
    expressions = {
        name: f"({term.place}) * ({term.time})" for name, term in terms.items()
    }
    training = history_until(temperature, cutoff_date, include_target_day=False).filter(
        F.col("obs_hour").isNotNull()
    )
    # Prepend a constant so that the first sum is the row count. The response (temperature) goes last.
    augmented_terms = [Term(), *terms.values(), Term(time="value")]
    sums = moment_sums(training, stations, augmented_terms).first()
    if sums[0] is None:
        return LinearModel(expressions, dict.fromkeys(terms))

    moments = np.zeros((len(augmented_terms), len(augmented_terms)))
    upper_idx = np.triu_indices(len(augmented_terms))
    moments[upper_idx] = moments.T[upper_idx] = np.array(sums) / sums[0]
    ridge = np.diag([0.0 if name == "intercept" else penalty for name in terms])
    solution, *_ = np.linalg.lstsq(
        moments[1:-1, 1:-1] + ridge, moments[1:-1, -1], rcond=_RANK_CUTOFF
    )
    return LinearModel(expressions, dict(zip(terms, solution.tolist())))


def predict_readings(
    model: LinearModel,
    temperature: DataFrame,
    stations: DataFrame,
    since: datetime.date = TARGET_DATE,
) -> DataFrame:
    """Return ``station, obs_date, obs_hour, observed, prediction`` for each station-hour on or after ``since``."""
    group_keys = ["station", "obs_date", "obs_hour"]
    grouped = temperature.filter(F.col("obs_date") >= since).groupBy(*group_keys)
    observed = grouped.agg(zero_if_tiny(F.avg("value")).alias("observed"))
    joined = observed.filter(F.col("obs_hour").isNotNull()).join(
        station_positions(stations, "height_m"), "station"
    )
    return joined.select(
        *group_keys, "observed", model.prediction().alias("prediction")
    )
