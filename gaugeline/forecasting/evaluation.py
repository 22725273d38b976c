"""Evaluate forecasts against observed temperatures and tune the kernel bandwidths.

``observations`` has a ``target_id``, an ``obs_hour`` and the ``temp_c`` measured at that target on its
date. A row is scored if its hour and value are valid and its target has a prediction.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.forecasting.config import CORRECTED_CONFIG, Bandwidths, KernelConfig
from gaugeline.forecasting.sums import aggregate_sums, compute_predictions, apply_weight
from gaugeline.forecasting.targets import forecast_targets, target_sums
from gaugeline.functions.dates import ALL_HOURS, HOURS_PER_DAY, hour_distance
from gaugeline.functions.kernels import KERNELS, Kernel, gaussian
from gaugeline.functions.numbers import is_finite
from gaugeline.options import require_positive
from gaugeline.plans.requests import literal_rows, literal_table
from gaugeline.plans.skew import repartition_by_key
from gaugeline.plans.workspace import checkpoint

_BANDWIDTH_COLUMNS = list(Bandwidths._fields)
_BANDWIDTH_SCHEMA = ", ".join(f"{name} double" for name in _BANDWIDTH_COLUMNS)
# Scores that agree to this many decimals are tied; further digits only reflect floating-point summation order.
_TIE_DECIMALS = 10


def _with_errors(forecast: DataFrame, observations: DataFrame) -> DataFrame:
    """Join forecasts to deduplicated observations, adding ``error`` and each observation's row count, ``copies``."""
    valid_observations = observations.filter(is_finite(F.col("temp_c")))
    by_observation = valid_observations.groupBy(
        "target_id", F.col("obs_hour").alias("target_hour"), "temp_c"
    )
    matched = forecast.join(
        by_observation.agg(F.count("*").alias("copies")), ["target_id", "target_hour"]
    )
    return matched.withColumn("error", F.col("prediction") - F.col("temp_c")).filter(
        F.col("error").isNotNull()
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("copies")) / F.sum("copies")


def _rmse() -> Column:
    return F.sqrt(_weighted_mean(F.pow("error", 2))).alias("rmse")


def _observed_targets(targets: DataFrame, observations: DataFrame) -> DataFrame:
    return checkpoint(
        targets.join(observations.select("target_id").distinct(), "target_id")
    )


def backtest(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    observations: DataFrame,
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Return error metrics as ``kernel, obs_hour, scored, bias, mae, rmse``. Positive bias means overprediction."""
    observed_targets = _observed_targets(targets, observations)
    forecast = forecast_targets(
        temperature, stations, observed_targets, ALL_HOURS, config
    )
    by_hour = _with_errors(forecast, observations).groupBy(
        "kernel", F.col("target_hour").alias("obs_hour")
    )
    return by_hour.agg(
        F.sum("copies").alias("scored"),
        _weighted_mean(F.col("error")).alias("bias"),
        _weighted_mean(F.abs("error")).alias("mae"),
        _rmse(),
    )


def score_bandwidths(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    observations: DataFrame,
    candidates: Sequence[Bandwidths],
    config: KernelConfig = CORRECTED_CONFIG,
    kernels: Sequence[Kernel] = KERNELS,
) -> DataFrame:
    """Return ``kernel, h_distance, h_date, h_time, rmse`` for every candidate, in a single scan of the readings.

    ``rmse`` is null if no observation could be scored. All settings except the bandwidths come from ``config``.
    """
    candidates = sorted(
        {Bandwidths(*map(float, candidate)) for candidate in candidates}
    )
    if not candidates:
        raise ValueError("there are no bandwidths to score")
    for candidate in candidates:
        for name, bandwidth in candidate._asdict().items():
            require_positive(name, bandwidth)
    candidates_df = literal_table(
        temperature.sparkSession, candidates, _BANDWIDTH_SCHEMA
    )
    bandwidth_pairs = [
        (candidate.h_distance, candidate.h_date) for candidate in candidates
    ]
    sums = target_sums(
        temperature,
        stations,
        _observed_targets(targets, observations),
        bandwidth_pairs,
        config,
    )

    observed_hours = observations.filter(
        F.col("obs_hour").between(0, HOURS_PER_DAY - 1)
    )
    observed_hours = observed_hours.select(
        "target_id", F.col("obs_hour").alias("target_hour")
    ).distinct()
    sums = repartition_by_key(sums, "target_id").join(observed_hours, "target_id")
    # Safe to broadcast: the caller supplies the candidate list, so its size does not depend on the data.
    sums = sums.join(F.broadcast(candidates_df), ["h_distance", "h_date"])
    sums = apply_weight(
        sums,
        gaussian(
            hour_distance(F.col("obs_hour"), F.col("target_hour")), F.col("h_time")
        ),
    )
    forecast_key = ["target_id", "target_hour", *_BANDWIDTH_COLUMNS]
    forecast = compute_predictions(
        aggregate_sums(sums, *forecast_key), forecast_key, kernels
    )

    scores = (
        _with_errors(forecast, observations)
        .groupBy("kernel", *_BANDWIDTH_COLUMNS)
        .agg(_rmse())
    )
    kernel_rows = literal_rows([(kernel,) for kernel in kernels], "kernel string")
    return candidates_df.select(kernel_rows, "*").join(
        scores, ["kernel", *_BANDWIDTH_COLUMNS], "left"
    )


def bandwidth_grid_search(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    observations: DataFrame,
    h_distances: Sequence[float] = (100, 500, 500000),
    h_dates: Sequence[float] = (10, 30, 100),
    h_times: Sequence[float] = (2, 5),
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Score every bandwidth combination and flag the ``best`` per kernel, breaking ties by smallest bandwidths."""
    candidates = [
        Bandwidths(*values) for values in product(h_distances, h_dates, h_times)
    ]
    scores = score_bandwidths(
        temperature, stations, targets, observations, candidates, config
    )
    rmse_order = F.round("rmse", _TIE_DECIMALS).asc_nulls_last()
    rank = F.row_number().over(
        Window.partitionBy("kernel").orderBy(rmse_order, *_BANDWIDTH_COLUMNS)
    )
    return scores.withColumn("best", (rank == 1) & F.col("rmse").isNotNull())


def _neighbouring_bandwidths(bandwidths: Bandwidths) -> Iterator[Bandwidths]:
    for name, factor in product(_BANDWIDTH_COLUMNS, (0.5, 2.0)):
        yield bandwidths._replace(**{name: getattr(bandwidths, name) * factor})


def _steepest_descent(
    start: Bandwidths,
    scores: Mapping[Bandwidths, float],
    max_steps: int,
    min_gain: float,
) -> list[Bandwidths]:
    """Return the steepest descent path. Unscored neighbours are skipped, and an unscored start ends the search."""
    path = [start]
    while len(path) <= max_steps and path[-1] in scores:
        neighbours = [
            candidate
            for candidate in _neighbouring_bandwidths(path[-1])
            if candidate in scores
        ]
        best = min(
            neighbours,
            key=lambda candidate: (round(scores[candidate], _TIE_DECIMALS), candidate),
            default=path[-1],
        )
        if scores[path[-1]] - scores[best] <= min_gain:
            break
        path.append(best)
    return path


def refine_bandwidths(
    temperature: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    observations: DataFrame,
    config: KernelConfig = CORRECTED_CONFIG,
    max_steps: int = 6,
    min_gain: float = 0.001,
) -> DataFrame:
    """Tune the product kernel by local search from ``config``, returning ``step, h_distance, h_date, h_time, rmse``.

    Each step halves or doubles the one bandwidth that lowers the RMSE most, until no improvement exceeds
    ``min_gain``. All candidates reachable in ``max_steps`` are scored up front, since that is cheaper than
    rescanning the history at each step.
    """
    reachable = {config.bandwidths}
    for _ in range(max_steps):
        reachable |= {
            neighbour
            for candidate in reachable
            for neighbour in _neighbouring_bandwidths(candidate)
        }
    scores_df = score_bandwidths(
        temperature,
        stations,
        targets,
        observations,
        list(reachable),
        config,
        ["product"],
    )
    scores = {
        Bandwidths(*values): rmse
        for *values, rmse in scores_df.select(*_BANDWIDTH_COLUMNS, "rmse")
        .dropna()
        .collect()
    }
    path = _steepest_descent(config.bandwidths, scores, max_steps, min_gain)
    steps = [
        (step, *candidate, scores.get(candidate)) for step, candidate in enumerate(path)
    ]
    return literal_table(
        temperature.sparkSession, steps, f"step int, {_BANDWIDTH_SCHEMA}, rmse double"
    )
