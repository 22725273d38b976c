"""Tests that sketches and clustering meet their documented guarantees."""

import numpy as np
import pytest

from gaugeline.operators import zones
from gaugeline.queries import sql_parts as sql
from tests.support.frames import day, readings

RECORD_YEARS_SQL = (
    f"(SELECT * FROM {sql.TEMPERATURE} WHERE year(obs_date) BETWEEN 1950 AND 2014)"
)


def assert_percentiles(estimates, groups, group_keys, count_column, percentiles):
    values_by_group = {
        tuple(group[key] for key in group_keys): np.array(group["values"])
        for group in groups.to_pylist()
    }
    assert len(estimates) == len(values_by_group) > 0
    for row in estimates:
        values = values_by_group[tuple(row[key] for key in group_keys)]
        assert row[count_column] == len(values)
        for percentile in percentiles:
            estimate = row[f"p{percentile:02d}"]
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= percentile / 100
                <= (values <= estimate).mean() + 0.002
            )


def assert_compact_zones(result, num_zones):
    points = np.column_stack([result["summer_mean"], result["winter_mean"]])
    labels = result["zone"].to_numpy()
    assert sorted(set(labels)) == list(range(1, num_zones + 1))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, num_zones + 1)]
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.1).all()
    assert (assigned_distances**2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("points", "count"),
    [
        ([(15.0, -2.0)] * 3, 1),
        ([(15.0, -2.0), (15.0, -3.0), (15.0, -3.0), (11.0, 0.0)], 3),
        ([(15.0, -2.0)] * 500 + [(15.0, -2.001), (15.001, -2.0), (-900.0, 900.0)], 4),
    ],
)
def test_no_empty_zones_with_few_distinct_points(spark, points, count):
    season_dates = ("2000-07-01", "2000-01-01")
    rows = [
        (str(index), date, value)
        for index, point in enumerate(points)
        for date, value in zip(season_dates, point)
    ]
    result = zones.station_climate_zones(
        readings(spark, [*rows, ("summer only", season_dates[0], 20.0)])
    ).toArrow()
    assert result.num_rows == len(points)
    assert_compact_zones(result, count)
