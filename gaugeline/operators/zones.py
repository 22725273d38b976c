"""Climate zones: k-means clustering of stations by mean summer and winter temperature."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.plans.workspace import checkpoint

Centre = tuple[float, float]

SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)

_FEATURE_COLUMNS = ["summer_mean", "winter_mean"]
# K-means has converged once no centre moves by more than this many degrees.
_CONVERGENCE_TOLERANCE = 0.04
_MAX_ITERATIONS = 100


def seasonal_means(readings: DataFrame) -> DataFrame:
    """Return ``station, summer_mean, winter_mean`` for the stations with readings in both seasons."""
    month = F.month("obs_date")

    def season_mean(months: tuple[int, ...]) -> Column:
        return zero_if_tiny(F.avg(F.when(month.isin(*months), F.col("value"))))

    by_station = readings.filter(month.isin(*SUMMER_MONTHS, *WINTER_MONTHS)).groupBy(
        "station"
    )
    means = by_station.agg(
        season_mean(SUMMER_MONTHS).alias("summer_mean"),
        season_mean(WINTER_MONTHS).alias("winter_mean"),
    )
    return means.dropna(subset=_FEATURE_COLUMNS)


def _nearest_centre(centres: list[Centre]) -> Column:
    """Return a struct with the ``distance`` and ``index`` of the nearest cluster centre."""
    candidates = [
        F.struct(
            F.hypot(F.col("summer_mean") - summer, F.col("winter_mean") - winter).alias(
                "distance"
            ),
            F.lit(index).alias("index"),
        )
        for index, (summer, winter) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def _zone_column(points: DataFrame, centres: list[Centre], num_zones: int) -> Column:
    """Run k-means from ``centres`` to convergence and return a column with each point's zone.

    MLlib can return empty or missing clusters. Until there are enough, each iteration seeds a new
    cluster with the point farthest from its centre. Usually the first iteration just confirms convergence.
    """
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centre(centres)
        by_centre = points.select(*_FEATURE_COLUMNS, nearest.alias("nearest")).groupBy(
            "nearest.index"
        )
        clusters = by_centre.agg(
            F.struct(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
            F.min(F.struct(*_FEATURE_COLUMNS)).alias("lowest"),
            F.max(F.struct(*_FEATURE_COLUMNS)).alias("highest"),
            F.max(F.struct("nearest.distance", *_FEATURE_COLUMNS)).alias("farthest"),
        ).collect()
        means = {cluster["index"]: tuple(cluster.mean) for cluster in clusters}
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(clusters) < num_zones and splittable:
            centres = [
                *means.values(),
                max(cluster.farthest for cluster in splittable)[1:],
            ]
        elif any(
            math.dist(mean, centres[index]) > _CONVERGENCE_TOLERANCE
            for index, mean in means.items()
        ):
            centres = list(means.values())
        else:
            return F.array_position(
                F.lit(sorted(means, key=means.get)), nearest["index"]
            ).cast("int")
    raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} iterations")


def station_climate_zones(
    readings: DataFrame, num_zones: int = 4, seed: int = 0
) -> DataFrame:
    """Return :func:`seasonal_means` with a ``zone`` column, numbered from the coolest summer to the warmest.

    No zone is empty, and there are fewer than ``num_zones`` only if there are fewer distinct points.
    """
    points = checkpoint(seasonal_means(readings))
    if points.isEmpty():
        return points.withColumn("zone", F.lit(None).cast("int"))
    features = points.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(
        k=num_zones, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
    ).fit(features)
    centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
    return points.withColumn("zone", _zone_column(points, centres, num_zones))
