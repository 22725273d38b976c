"""Queries for evaluating and tuning the kernel forecast and for fitting alternative linear models."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.forecasting import evaluation
from gaugeline.forecasting.regression import (
    FORECAST_TERMS,
    LinearModel,
    fit_temperature_model,
    predict_readings,
)
from gaugeline.plans.workspace import fresh_folder
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive

# Light regularization so that a model trained on few stations does not make extreme predictions for unseen ones.
_RIDGE_PENALTY = 0.001


def _scoring_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    archive = Archive(spark, data_dir)
    targets = archive.table("forecast_targets")
    observations = archive.table("target_observations")
    return archive.temperature(), archive.stations(), targets, observations


def _errors_sql(bandwidths: str) -> str:
    """Build a subquery of forecast errors for each scored observation, kernel and bandwidth combination."""
    return f"""(
    SELECT forecast.*, prediction - temp_c AS error
    FROM {sql.target_forecasts(bandwidths, sql.ALL_HOURS)} forecast
    JOIN target_observations seen ON seen.target_id = forecast.target_id AND obs_hour = target_hour
    WHERE prediction IS NOT NULL AND isfinite(temp_c)
)"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both kernels against observations at the target locations and return error metrics by hour."""
    return evaluation.backtest(*_scoring_inputs(spark, data_dir))


FORECAST_BACKTEST_SQL = f"""
SELECT kernel, target_hour AS obs_hour, count(*) AS scored, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM {_errors_sql(sql.CORRECTED_BANDWIDTHS)} GROUP BY ALL
"""


def bandwidth_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over bandwidths and flag the combination with the lowest RMSE for each kernel."""
    return evaluation.bandwidth_grid_search(*_scoring_inputs(spark, data_dir))


BANDWIDTH_GRID_SEARCH_SQL = f"""
WITH settings AS (
    SELECT * FROM unnest([100, 500, 500000]::DOUBLE[]) a(h_distance),
                  unnest([10, 30, 100]::DOUBLE[]) b(h_date), unnest([2, 5]::DOUBLE[]) c(h_time)
), scores AS (
    SELECT kernel, h_distance, h_date, h_time, sqrt(avg(error * error)) AS rmse
    FROM (SELECT * FROM {sql.KERNELS}, settings) NATURAL LEFT JOIN {_errors_sql("settings")} GROUP BY ALL
)
SELECT *, rmse IS NOT NULL AND row_number() OVER ranking = 1 AS best
FROM scores WINDOW ranking AS (PARTITION BY kernel ORDER BY rmse NULLS LAST, h_distance, h_date, h_time)
"""


def refine_bandwidths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively tune the product kernel's bandwidths against observed temperatures."""
    return evaluation.refine_bandwidths(*_scoring_inputs(spark, data_dir))


def temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of temperature on location, season and hour and return its coefficients."""
    archive = Archive(spark, data_dir)
    return (
        fit_temperature_model(archive.temperature(), archive.stations())
        .table(spark)
        .drop("expression")
    )


def learned_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings before the default date, save and reload the model, and predict readings from that date on."""
    archive = Archive(spark, data_dir)
    temperature = archive.temperature()
    stations = archive.stations()
    path = fresh_folder(spark, "temperature_model")
    fit_temperature_model(
        temperature, stations, terms=FORECAST_TERMS, penalty=_RIDGE_PENALTY
    ).save(spark, path)
    return predict_readings(LinearModel.load(spark, path), temperature, stations)
