"""Tests validating linear models against NumPy least squares and held-out readings."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gaugeline.defaults import TARGET_DATE
from gaugeline.forecasting.regression import (
    FORECAST_TERMS,
    LinearModel,
    fit_temperature_model,
    predict_readings,
)
from gaugeline.queries import models
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive
from tests.support.compare import assert_same_rows, run_duckdb
from tests.support.frames import (
    STATIONS_SCHEMA,
    day,
    make_df,
    readings,
    collect_sorted_rows,
)

LOCATED_READINGS_SQL = f"(SELECT * FROM {sql.TEMPERATURE} JOIN {sql.POSITIONS} USING (station) WHERE obs_hour IS NOT NULL)"
TRAINING_SQL = f"SELECT *, dayofyear(obs_date) AS day FROM {LOCATED_READINGS_SQL} WHERE obs_date < DATE '2014-07-10'"


def test_coefficients_match_numpy_least_squares(spark, larger_archive):
    training_pdf = run_duckdb(TRAINING_SQL, larger_archive).to_pandas()
    season_angle = 2 * np.pi * training_pdf["day"] / 365
    hour_angle = 2 * np.pi * training_pdf["obs_hour"] / 24
    design_columns = {
        "intercept": np.ones(len(training_pdf)),
        "latitude": training_pdf["latitude"] - 55.9,
        "longitude": training_pdf["longitude"] - 12.7166,
        "season_sin": np.sin(season_angle),
        "season_cos": np.cos(season_angle),
        "hour_sin": np.sin(hour_angle),
        "hour_cos": np.cos(hour_angle),
    }
    solution, *_ = np.linalg.lstsq(
        np.column_stack(list(design_columns.values())), training_pdf["value"]
    )
    coefficients = dict(models.temperature_regression(spark, larger_archive).collect())
    assert coefficients == pytest.approx(dict(zip(design_columns, solution)), rel=1e-8)


def test_fit_handles_collinear_terms(spark):
    dates = [day(f"2010-{month:02d}-01") for month in range(1, 13)]
    noon_readings_df = readings(
        spark,
        [
            ("A", date, 5 + 3 * math.sin(math.tau * date.timetuple().tm_yday / 365))
            for date in dates
        ],
    )
    single_station_df = make_df(
        spark, [("A", 60.0, 15.0, math.nan)], f"{STATIONS_SCHEMA}, height_m double"
    )
    model = fit_temperature_model(
        noon_readings_df, single_station_df, terms=FORECAST_TERMS
    )
    predictions = collect_sorted_rows(
        predict_readings(model, noon_readings_df, single_station_df, since=dates[0])
    )
    assert len(predictions) == 12
    assert [row[-1] for row in predictions] == pytest.approx(
        [row[-2] for row in predictions]
    )


def test_model_without_training_rows_round_trips_and_predicts_null(spark, tmp_path):
    holdout_df = readings(spark, [("A", TARGET_DATE, 1.0)])
    stations_df = make_df(
        spark, [("A", 60.0, 15.0, None)], f"{STATIONS_SCHEMA}, height_m double"
    )
    model = fit_temperature_model(holdout_df, stations_df)
    path = str(tmp_path / "model")
    model.save(spark, path)
    assert LinearModel.load(spark, path) == model
    assert collect_sorted_rows(predict_readings(model, holdout_df, stations_df)) == [
        ("A", TARGET_DATE, 12, 1.0, None)
    ]
    with pytest.raises(AnalysisException):
        model.save(spark, path)


@pytest.mark.parametrize("archive", ["sample_archive", "larger_archive"])
def test_learned_forecast_beats_mean_baseline_on_holdout(request, spark, archive):
    archive_path = request.getfixturevalue(archive)
    forecast = models.learned_temperature_forecast(spark, archive_path).toArrow()
    holdout_sql = f"""
        SELECT station, obs_date, obs_hour, avg(value) AS observed FROM {LOCATED_READINGS_SQL}
        WHERE obs_date >= DATE '2014-07-10' GROUP BY ALL
    """
    assert_same_rows(
        forecast.drop_columns("prediction"), run_duckdb(holdout_sql, archive_path)
    )
    observed = forecast["observed"].to_numpy()
    training_mean = run_duckdb(TRAINING_SQL, archive_path)["value"].to_numpy().mean()
    assert np.linalg.norm(
        forecast["prediction"].to_numpy() - observed
    ) <= 0.6 * np.linalg.norm(training_mean - observed)


def test_holdout_temperatures_do_not_leak_into_training(spark, sample_archive):
    archive = Archive(spark, sample_archive)
    perturbed_value = F.when(F.col("obs_date") < TARGET_DATE, F.col("value")).otherwise(
        99.0
    )
    perturbed_df = archive.temperature().withColumn("value", perturbed_value)
    expected = fit_temperature_model(
        archive.temperature(), archive.stations(), terms=FORECAST_TERMS
    )
    model = fit_temperature_model(
        perturbed_df, archive.stations(), terms=FORECAST_TERMS
    )
    assert model.coefficients == pytest.approx(expected.coefficients)
