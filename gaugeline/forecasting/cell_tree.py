"""Product-kernel forecasts with a proven error bound, using a spatial cell tree (after Barnes and Hut, 1986).

All stations in a cell lie within its radius, so their distance weights have known lower and upper
bounds. A forecast starts from the coarsest cells and expands only those whose bounds are too wide
for the tolerance. High-weight regions resolve to individual stations; the rest use cell aggregates.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.forecasting.config import KernelConfig
from gaugeline.forecasting.sums import hour_kernel
from gaugeline.functions.geo import Point, great_circle_km
from gaugeline.functions.kernels import gaussian
from gaugeline.operators.features import expand_target_hours
from gaugeline.plans.skew import lookup_join, repartition_by_key
from gaugeline.plans.workspace import checkpoint

REQUEST = ["station", "target_hour"]
# The total weight of a set of station-hours, and the weighted sums of their means and squared means.
MOMENTS = ["weight", "total", "squares"]
OWN_MOMENTS = [f"own_{name}" for name in MOMENTS]

# Cell size per tree level. Individual stations are the leaves below the finest level.
_CELL_DEGREES = [8.0 / 4**level for level in range(7)]
_ROOT = ""
# Expand a cell if subtracting the held-out station leaves less than this fraction of its weight,
# because rounding error would dominate the remainder.
_SMALLEST_REMAINDER = 1e-6


def weighted_sums(weight: Column, names: Sequence[str]) -> list[Column]:
    """Return a weighted sum expression for each column in ``names``, aliased to that column's name."""
    return [F.sum(weight * F.col(name)).alias(name) for name in names]


def _cell_path() -> Column:
    """Return the ids of the cells containing a station's coordinates, from the root to the station's leaf."""
    cells = [
        F.concat_ws(
            " ",
            F.lit(level),
            F.floor(F.col("latitude") / size),
            F.floor(F.col("longitude") / size),
        )
        for level, size in enumerate(_CELL_DEGREES)
    ]
    return F.array(F.lit(_ROOT), *cells, F.concat(F.lit("station "), "station"))


def _build_cell_tree(
    history: DataFrame, hours: Sequence[int], config: KernelConfig
) -> DataFrame:
    """Return one row per ``cell`` and target hour, with its ``parent``, centre, radius, moments and station count."""
    by_station = expand_target_hours(history, hours).groupBy(
        "station", "latitude", "longitude", "target_hour"
    )
    stations = by_station.agg(
        *weighted_sums(hour_kernel(F.col("target_hour"), config), MOMENTS)
    )
    exploded = stations.withColumn("path", _cell_path()).select(
        "*", F.posexplode("path").alias("depth", "cell")
    )
    by_cell = exploded.filter("depth > 0").groupBy(
        F.get("path", F.col("depth") - 1).alias("parent"), "cell", "target_hour"
    )
    axes = ("latitude", "longitude")
    diagonal = F.hypot(*(F.max(axis) - F.min(axis) for axis in axes))
    return by_cell.agg(
        *(((F.min(axis) + F.max(axis)) / 2).alias(f"cell_{axis}") for axis in axes),
        (diagonal * math.radians(config.radius_km) / 2).alias("radius_km"),
        F.count("*").alias("stations"),
        *weighted_sums(F.lit(1.0), MOMENTS),
    )


def _child_terms(
    opened: DataFrame, questions: DataFrame, tree: DataFrame, config: KernelConfig
) -> DataFrame:
    """Return one term per child of an expanded cell. ``place`` +/- ``leeway`` bounds its stations' distance weights."""
    children = lookup_join(
        repartition_by_key(opened.join(questions, "question"), "question"),
        tree,
        ["parent", "target_hour"],
    )
    has_holdout = F.coalesce(F.array_contains("own_path", F.col("cell")), F.lit(False))
    distance = great_circle_km(
        Point.columns(), Point.columns("cell_"), config.radius_km
    )
    max_weight = gaussian(
        F.greatest(distance - F.col("radius_km"), F.lit(0.0)), config.h_distance_km
    )
    min_weight = gaussian(distance + F.col("radius_km"), config.h_distance_km)
    return children.filter(~has_holdout | (F.col("stations") > 1)).select(
        "question",
        "cell",
        *(
            (F.col(name) - has_holdout.cast("int") * F.col(holdout)).alias(name)
            for name, holdout in zip(MOMENTS, OWN_MOMENTS)
        ),
        ((max_weight + min_weight) / 2).alias("place"),
        ((max_weight - min_weight) / 2).alias("leeway"),
        (
            has_holdout
            & (F.col("own_weight") > (1 - _SMALLEST_REMAINDER) * F.col("weight"))
        ).alias("swamped"),
    )


def _check_convergence(terms: DataFrame, tolerance: float) -> DataFrame:
    """Add each query point's ``prediction``, and flag terms to expand (``open``) and converged points (``settled``).

    A term shifts the mean by at most its weight uncertainty (``leeway``) times its values' deviation from
    that mean, divided by the minimum total weight. If no term exceeds an equal share of either error budget
    below, that minimum is over half the estimated weight, and the total error is within the tolerance.
    """
    query_window = Window.partitionBy("question")
    weight, total, squares, distance_weight, uncertainty, mean = map(
        F.col, [*MOMENTS, "place", "leeway", "prediction"]
    )
    weight_sum, weighted_total = (
        F.sum(distance_weight * moment).over(query_window) for moment in (weight, total)
    )
    query_columns = {
        "prediction": F.try_divide(weighted_total, weight_sum),
        "share": weight_sum / 2 / F.count("*").over(query_window),
    }
    deviation = F.sqrt(F.abs(weight)) * F.sqrt(
        F.abs(squares - 2 * mean * total + mean * mean * weight)
    )
    exceeds_budget = (uncertainty * weight > F.col("share")) | (
        uncertainty * deviation > tolerance * F.col("share")
    )
    should_expand = F.col("swamped") | ((uncertainty > 0) & exceeds_budget).eqNullSafe(
        True
    )
    return (
        terms.withColumns(query_columns)
        .withColumn("open", should_expand)
        .withColumn("settled", ~F.max("open").over(query_window))
    )


def tree_forecast(
    history: DataFrame, requests: DataFrame, config: KernelConfig, tolerance: float
) -> DataFrame:
    """Return ``station, target_hour, prediction`` within ``tolerance`` of the exact forecast.

    ``history`` holds moments per station-hour; both it and ``requests`` must include coordinates. A request
    with a positive ``own_weight`` is forecast with its station held out. Other requests are deduplicated
    by location and hour, so each query point is computed once.
    """
    holdout_path = F.when(F.col("own_weight") > 0, _cell_path())
    query_keys = ["latitude", "longitude", "target_hour", "own_path"]
    keyed_requests = requests.withColumn("own_path", holdout_path).withColumn(
        "question", F.md5(F.to_json(F.struct(*query_keys)))
    )
    query_points = checkpoint(
        keyed_requests.select("question", *query_keys, *OWN_MOMENTS).distinct()
    )
    hours = [
        row.target_hour
        for row in query_points.select("target_hour").distinct().collect()
    ]
    tree = checkpoint(_build_cell_tree(history, hours, config))

    terms = _child_terms(
        query_points.select("question", F.lit(_ROOT).alias("parent")),
        query_points,
        tree,
        config,
    )
    converged_dfs = []
    while True:
        evaluated_terms = checkpoint(_check_convergence(terms, tolerance))
        converged_dfs.append(
            evaluated_terms.filter("settled").select("question", "prediction")
        )
        cells_to_expand = evaluated_terms.filter("open").select(
            "question", F.col("cell").alias("parent")
        )
        if cells_to_expand.isEmpty():
            break
        unexpanded_terms = evaluated_terms.filter("NOT settled AND NOT open").select(
            *terms.columns
        )
        terms = unexpanded_terms.union(
            _child_terms(cells_to_expand, query_points, tree, config)
        )
    predictions = lookup_join(
        keyed_requests,
        checkpoint(reduce(DataFrame.union, converged_dfs).distinct()),
        ["question"],
        "left",
    )
    return predictions.select(*REQUEST, "prediction")
