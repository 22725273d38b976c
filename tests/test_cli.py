"""Tests for the command-line interface."""

import pytest

from gaugeline.cli import main
from gaugeline.defaults import TARGET_DATE
from gaugeline.forecasting.config import KernelConfig
from tests.support.brute_force import predict
from tests.support.files import read_part_lines, write_sample_delivery, write_lines
from tests.support.frames import day

pytestmark = pytest.mark.usefixtures("spark")


def test_report(tmp_path):
    main(
        [
            "report",
            write_sample_delivery(tmp_path / "in"),
            str(tmp_path / "out"),
            "--region",
            "East",
            "--observed-days",
        ]
    )
    assert read_part_lines(tmp_path / "out" / "monthly_mean") == [
        "2001;7;B;31.0",
        "2000;7;A;19.0",
        "2001;1;B;-3.1",
    ]


def test_report_accepts_single_files_with_custom_names(tmp_path):
    # Synthetic test data.
    write_lines(tmp_path / "t.csv", ["A;2000-07-01;06:00:00;12"])
    write_lines(
        tmp_path / "p.csv", ["A;2000-07-01;06:00:00;3", "B;2000-07-01;06:00:00;9"]
    )
    write_lines(tmp_path / "east.csv", ["A;Norrby"])
    file_options = [
        "--temperature",
        "t.csv",
        "--precipitation",
        "p.csv",
        "--regions",
        "east.csv",
    ]
    main(
        [
            "report",
            str(tmp_path),
            str(tmp_path / "out"),
            "--region",
            "East",
            *file_options,
        ]
    )
    assert read_part_lines(tmp_path / "out" / "regional_precipitation") == [
        "2000;7;3.0"
    ]


def test_top_rows(tmp_path, capsys):
    main(
        ["top-rows", write_sample_delivery(tmp_path), "--region", "East", "--rows", "1"]
    )
    assert "|2001|B         |31.0     |" in capsys.readouterr().out


def test_forecast(tmp_path):
    station_b_options = [
        "--latitude",
        "56",
        "--longitude",
        "13",
        "--h-distance-km",
        "1",
        "--h-time",
        "0.1",
        "--hours",
        "12",
    ]
    main(
        [
            "forecast",
            write_sample_delivery(tmp_path / "in"),
            str(tmp_path / "out"),
            "--corrected",
            *station_b_options,
        ]
    )
    (line,) = read_part_lines(tmp_path / "out" / "kernel=product")
    assert list(map(float, line.split(";"))) == pytest.approx([12, 31])


def test_list_and_query(sample_archive, tmp_path, capsys):
    main(["list"])
    assert "\nyearly_max: " in capsys.readouterr().out
    main(
        [
            "query",
            "yearly_max",
            sample_archive,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "text",
        ]
    )
    maxima = [float(line.split(";")[1]) for line in read_part_lines(tmp_path / "out")]
    assert maxima and maxima == sorted(maxima, reverse=True)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["forecast", "in", "out", "--h-date", "0"], "h_date must be positive"),
        (["query", "x", "in"], "no analysis"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("swap_axes", [False, True])
def test_narrow_distance_kernel_swaps_axes_only_when_requested(tmp_path, swap_axes):
    options = [
        "--latitude",
        "57",
        "--longitude",
        "16",
        "--h-distance-km",
        "100",
        "--hours",
        "12",
    ]
    main(
        [
            "forecast",
            write_sample_delivery(tmp_path / "in"),
            str(tmp_path / "out"),
            *options,
            *["--swap-axes"] * swap_axes,
        ]
    )
    history = [("A", day("2000-07-01"), 6, 12), ("A", day("2000-07-01"), 12, 26)]
    history += [("B", day("2001-07-01"), 12, 31), ("B", day("2001-01-01"), 6, -3.1)]
    config = KernelConfig(h_distance_km=100, swap_axes=swap_axes)
    expected = predict(
        history,
        [("A", 58.4, 15.6), ("B", 56.0, 13.0)],
        (57, 16),
        TARGET_DATE,
        12,
        config,
        "product",
    )
    (line,) = read_part_lines(tmp_path / "out" / "kernel=product")
    assert float(line.split(";")[1]) == pytest.approx(expected)
