"""Tests for kernel forecasts against the brute-force reference implementation."""

import datetime
import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.defaults import TARGET_DATE, TARGET_HOURS
from gaugeline.forecasting import cell_tree, evaluation, network, point, sweeps
from gaugeline.forecasting.config import CORRECTED_CONFIG, STANDARD_CONFIG, KernelConfig
from gaugeline.forecasting.targets import _TargetKernels, forecast_targets
from tests.support.brute_force import predict
from tests.support.frames import (
    STATIONS_SCHEMA,
    make_arrow_table,
    day,
    make_df,
    collect_rows,
    readings,
    collect_sorted_rows,
)

TARGET_LOCATION = (55.9, 12.7166)
RELOCATED_STATION_ROWS = [("A", 56.0, 13.0), ("A", 64.0, 20.0), ("A", 56.0, 13.0)]
REGISTER = [
    *RELOCATED_STATION_ROWS,
    ("B", 59.3, 18.1),
    ("C", 67.9, 20.2),
    ("D", 59.3, 18.1),
]
TARGETS_SCHEMA = "target_id bigint, latitude double, longitude double, target_date date"
REQUESTS = [
    (1, 57.0, 14.0, day("2014-07-10")),
    (2, 65.0, 21.0, day("2012-02-29")),
    (3, 60.0, 16.0, day("2013-01-05")),
]
NARROW_SWAPPED = replace(STANDARD_CONFIG, h_distance_km=300)


def make_seasonal_history(
    stations: list[str], count: int, seed: int = 1
) -> list[tuple]:
    """Generate seasonal readings covering the target date, the preceding leap day and the surrounding years."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        date = TARGET_DATE - datetime.timedelta(
            rng.choice([0, 862, rng.randint(-30, 1200), rng.randint(0, 1200)])
        )
        hour = rng.choice([None, *range(24)])
        index = rng.randrange(len(stations))
        value = (
            8
            - 10 * math.cos(date.timetuple().tm_yday / 58)
            - 2 * (index % 5)
            + rng.gauss(0, 3)
        )
        rows.append((stations[index], date, hour, value))
    return rows + rows[:10]


HISTORY = make_seasonal_history(["A", "A", "B", "C", "D", "unregistered"], 400)


@pytest.fixture(scope="module")
def inputs(spark):
    return readings(spark, HISTORY), make_df(spark, REGISTER, STATIONS_SCHEMA)


def test_forecast_matches_hand_computed_values(spark):
    readings_df = readings(
        spark, [("A", TARGET_DATE, 12, 20.0), ("A", TARGET_DATE, 7, 10.0)]
    )
    forecast_df = point.forecast(
        readings_df,
        make_df(spark, [("A", *TARGET_LOCATION)], STATIONS_SCHEMA),
        hours=[12],
    )
    assert collect_rows(forecast_df) == [
        ("product", 12, pytest.approx(17.310586)),
        ("sum", 12, pytest.approx(15.588799)),
    ]


@pytest.mark.parametrize(
    "config",
    [
        KernelConfig(),
        NARROW_SWAPPED,
        CORRECTED_CONFIG,
        replace(CORRECTED_CONFIG, rule="none", h_time=0.5),
    ],
)
def test_forecast_matches_brute_force(inputs, config):
    forecast = collect_rows(point.forecast(*inputs, config=config))
    assert [row[:2] for row in forecast] == [
        (kernel, hour) for kernel in ("product", "sum") for hour in TARGET_HOURS
    ]
    for kernel, hour, prediction in forecast:
        expected = predict(
            HISTORY, REGISTER, TARGET_LOCATION, TARGET_DATE, hour, config, kernel
        )
        assert prediction == pytest.approx(expected, rel=1e-10)


def test_forecast_is_null_for_every_hour_without_history(inputs):
    forecast_df = point.forecast_sum_kernel(*inputs, date=day("1900-01-01"))
    assert collect_rows(forecast_df) == [("sum", hour, None) for hour in TARGET_HOURS]


@pytest.mark.parametrize("width", [0, -1, math.nan, math.inf])
@pytest.mark.parametrize("name", ["h_distance_km", "h_date", "h_time"])
def test_bandwidths_must_be_positive(name, width):
    with pytest.raises(ValueError, match=name):
        KernelConfig(**{name: width})


@pytest.mark.parametrize(
    ("config", "targets_per_scan"), [(CORRECTED_CONFIG, 1), (NARROW_SWAPPED, 64)]
)
def test_history_cutoff_is_applied_per_target(spark, inputs, config, targets_per_scan):
    forecast = collect_sorted_rows(
        forecast_targets(
            *inputs,
            make_df(spark, REQUESTS, TARGETS_SCHEMA),
            [0, 13],
            config,
            targets_per_scan,
        )
    )
    assert len(forecast) == 12
    for target_id, kernel, hour, prediction in forecast:
        _, *location, date = REQUESTS[target_id - 1]
        assert prediction == pytest.approx(
            predict(HISTORY, REGISTER, location, date, hour, config, kernel), rel=1e-10
        )


def test_duplicate_requests_match_exactly_and_invalid_requests_return_nulls(
    spark, inputs
):
    requests = [REQUESTS[0], (8, *REQUESTS[0][1:]), (9, math.nan, None, TARGET_DATE)]
    forecast = collect_sorted_rows(
        forecast_targets(*inputs, make_df(spark, requests, TARGETS_SCHEMA))
    )
    original, duplicate, invalid = (
        [row[3] for row in forecast if row[0] == target_id] for target_id in (1, 8, 9)
    )
    assert original == duplicate and None not in original
    assert invalid == [None] * 22


def test_large_partition_is_fully_aggregated_in_bounded_memory(spark):
    schema = "target_id bigint, target_latitude double, target_longitude double, target_date date"
    kernels = _TargetKernels(
        make_arrow_table(REQUESTS, schema),
        [CORRECTED_CONFIG.bandwidths[:2]],
        CORRECTED_CONFIG,
    )

    def generate_batches():
        for start in range(0, 5_000_000, 10_000):
            row_ids = np.arange(start, start + 10_000, dtype=np.int32)
            station = pa.array(row_ids // 70_000).cast(pa.string())
            date = pa.array(row_ids % 9_000, pa.date32())
            yield pa.record_batch(
                [station, date, row_ids % 24, row_ids % 5.0],
                ["station", "obs_date", "obs_hour", "value"],
            )

    unweighted_sums = np.zeros((2, len(REQUESTS)))
    peak_arrow_bytes = 0
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in kernels.weigh_days(generate_batches()):
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_arrow_bytes
            )
            for value, sums in zip(
                batch["value"].to_pylist(), batch["day_sums"].to_pylist()
            ):
                unweighted_sums += (
                    np.frombuffer(sums).reshape(2, len(REQUESTS), -1)[..., -1]
                    if sums
                    else [[1], [value]]
                )
        _, peak_numpy_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert unweighted_sums.tolist() == [[5_000_000] * 3, [10_000_000] * 3]
    assert peak_arrow_bytes + peak_numpy_bytes < 100e6


def test_grid_forecast_uses_nearest_register_row_per_point(inputs):
    forecast = collect_sorted_rows(
        sweeps.forecast_grid(*inputs, sweeps.Grid(55, 67, 11, 23, step=6), hours=[6])
    )
    assert [row[:2] for row in forecast] == [
        (lat, lon) for lat in (55, 61, 67) for lon in (11, 17, 23)
    ]
    for *location, hour, prediction in forecast:
        assert prediction == pytest.approx(
            predict(
                HISTORY,
                REGISTER,
                location,
                TARGET_DATE,
                hour,
                CORRECTED_CONFIG,
                "product",
            )
        )


@pytest.mark.parametrize("config", [CORRECTED_CONFIG, KernelConfig()])
def test_days_ahead_forecast_uses_first_day_history_cutoff(inputs, config):
    available_history = [
        row
        for row in HISTORY
        if row[1] < TARGET_DATE or (row[1] == TARGET_DATE and config.include_target_day)
    ]
    forecast = collect_sorted_rows(
        sweeps.forecast_days_ahead(*inputs, days=400, hours=[18], config=config)
    )
    assert len(forecast) == 400
    for date, hour, prediction in forecast:
        assert prediction == pytest.approx(
            predict(
                available_history,
                REGISTER,
                TARGET_LOCATION,
                date,
                hour,
                config,
                "product",
            )
        )


def test_bandwidth_refinement_matches_reference_coordinate_descent(spark, inputs):
    valid_rows = [
        (1, 12, 17.0),
        (1, 12, 17.0),
        (1, 3, 16.0),
        (2, 6, -4.0),
        (3, 0, -5.0),
    ]

    def rmse(bandwidths):
        config = replace(
            CORRECTED_CONFIG,
            h_distance_km=bandwidths[0],
            h_date=bandwidths[1],
            h_time=bandwidths[2],
        )
        errors = [
            predict(
                HISTORY,
                REGISTER,
                REQUESTS[target_id - 1][1:3],
                REQUESTS[target_id - 1][3],
                hour,
                config,
                "product",
            )
            - value
            for target_id, hour, value in valid_rows
        ]
        return math.sqrt(sum(error**2 for error in errors) / len(errors))

    descent_path = [(500.0, 100.0, 5.0)]
    while len(descent_path) <= 6:
        current = descent_path[-1]
        candidates = [
            (*current[:axis], current[axis] * factor, *current[axis + 1 :])
            for axis in range(3)
            for factor in (0.5, 2)
        ]
        best = min(candidates, key=lambda bandwidths: (rmse(bandwidths), bandwidths))
        if rmse(current) - rmse(best) <= 0.001:
            break
        descent_path.append(best)

    invalid_rows = [(1, 24, 0.0), (1, None, 0.0), (2, 6, math.nan), (9, 6, 0.0)]
    observations_df = make_df(
        spark,
        valid_rows + invalid_rows,
        "target_id bigint, obs_hour int, temp_c double",
    )
    steps = collect_rows(
        evaluation.refine_bandwidths(
            *inputs, make_df(spark, REQUESTS, TARGETS_SCHEMA), observations_df
        )
    )
    assert len(descent_path) > 2
    assert steps == [
        (step, *bandwidths, pytest.approx(rmse(bandwidths)))
        for step, bandwidths in enumerate(descent_path)
    ]


class TestAcrossTheNetwork:
    """Tests on a dense network with readings skewed to one station, plus increasingly remote stations."""

    rng = random.Random(3)
    OUTPOSTS = [
        (45.0, 15.0),
        (30.0, 15.0),
        (0.0, 15.0),
        (-89.9, 0.0),
        (-40.0, 179.9),
        (-40.5, -179.8),
        (90.0, 0.0),
    ]
    PLACES = OUTPOSTS + list(
        zip(
            map(rng.uniform, [56] * 60, [60] * 60),
            map(rng.uniform, [12] * 60, [18] * 60),
        )
    )
    REGISTER = [(f"s{index}", *location) for index, location in enumerate(PLACES)]
    POSITIONS = {station: location for station, *location in REGISTER}
    HISTORY = make_seasonal_history(
        [row[0] for row in REGISTER[3:]] + ["s20"] * 30 + ["s0"], 1500
    )

    def assert_close(
        self, prediction, history, station, hour, tolerance, config=CORRECTED_CONFIG
    ):
        expected = predict(
            history,
            self.REGISTER,
            self.POSITIONS[station],
            TARGET_DATE,
            hour,
            config,
            "product",
        )
        assert prediction == (
            None if expected is None else pytest.approx(expected, abs=tolerance)
        ), station

    @pytest.mark.parametrize(
        ("tolerance", "h_distance_km"), [(0.05, 500), (0.001, 500), (0.05, 50)]
    )
    def test_all_site_forecasts_are_within_tolerance(
        self, spark, tolerance, h_distance_km
    ):
        input_dfs = readings(spark, self.HISTORY), make_df(
            spark, self.REGISTER, STATIONS_SCHEMA
        )
        config = replace(CORRECTED_CONFIG, h_distance_km=h_distance_km)
        forecast = dict(
            network.forecast_all_sites(
                *input_dfs, config=config, tolerance=tolerance
            ).collect()
        )
        assert forecast.keys() == self.POSITIONS.keys()
        for station, prediction in forecast.items():
            self.assert_close(prediction, self.HISTORY, station, 12, tolerance, config)

    def test_leave_one_out_excludes_held_out_station_readings(self, spark):
        input_dfs = readings(spark, self.HISTORY), make_df(
            spark, self.REGISTER, STATIONS_SCHEMA
        )
        forecast = collect_sorted_rows(network.leave_one_station_out(*input_dfs))
        expected_keys = {
            (row[0], row[2])
            for row in self.HISTORY
            if row[1] == TARGET_DATE and row[2] is not None
        }
        assert [row[:2] for row in forecast] == sorted(expected_keys)
        for station, hour, _, prediction in forecast:
            self.assert_close(
                prediction,
                [row for row in self.HISTORY if row[0] != station],
                station,
                hour,
                0.05,
            )

    @pytest.fixture
    def terms(self, monkeypatch):
        """Capture the terms added at each level of the cell tree."""
        levels, child_terms = [], cell_tree._child_terms
        monkeypatch.setattr(
            cell_tree,
            "_child_terms",
            lambda *args: levels.append(child_terms(*args)) or levels[-1],
        )
        return levels

    def test_colocated_remote_stations_share_one_forecast(self, spark, terms):
        register = self.REGISTER[len(self.OUTPOSTS) :] + [
            (f"new{index}", 0.0, 0.0) for index in range(500)
        ]
        forecast_df = network.forecast_all_sites(
            readings(spark, self.HISTORY), make_df(spark, register, STATIONS_SCHEMA)
        )
        expected = predict(
            self.HISTORY,
            register,
            (0.0, 0.0),
            TARGET_DATE,
            12,
            CORRECTED_CONFIG,
            "product",
        )
        colocated_rows = collect_rows(forecast_df.filter("station LIKE 'new%'"))
        assert [row[1] for row in colocated_rows] == pytest.approx(
            [expected] * 500, abs=0.05
        )
        assert terms[0].select("question").distinct().count() == 1

    def test_many_remote_sites_avoid_cross_join_with_stations(self, spark, terms):
        rng = random.Random(4)
        register = [
            (f"s{index}", rng.uniform(55, 69), rng.uniform(11, 24))
            for index in range(3000)
        ]
        remote_sites = [
            (f"new{index}", rng.uniform(0, 30), rng.uniform(-30, 60))
            for index in range(2000)
        ]
        history = make_seasonal_history([row[0] for row in register], 9000)
        input_dfs = readings(spark, history), make_df(
            spark, register + remote_sites, STATIONS_SCHEMA
        )
        forecast = dict(network.forecast_all_sites(*input_dfs).collect())
        for station, *location in remote_sites[::100]:
            expected = predict(
                history,
                register,
                location,
                TARGET_DATE,
                12,
                CORRECTED_CONFIG,
                "product",
            )
            assert forecast[station] == pytest.approx(expected, abs=0.05)
        assert None not in forecast.values()
        assert sum(level.count() for level in terms) < 0.15 * len(remote_sites) * len(
            register
        )

    def test_dense_network_uses_lattice_without_cell_tree_fallback(self, spark, terms):
        input_dfs = readings(spark, self.HISTORY), make_df(
            spark, self.REGISTER[len(self.OUTPOSTS) :], STATIONS_SCHEMA
        )
        assert network.leave_one_station_out(*input_dfs).count() > 0
        assert terms == []
