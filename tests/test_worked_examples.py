"""Check query results on small synthetic datasets against hand-calculated values.

Most examples use exp(-1) = 0.367879, the kernel weight of a reading one bandwidth away.
"""

import math

import pytest

from gaugeline.queries import temperature
from gaugeline.queries.catalog import all_queries
from tests.support.archives import write_archive
from tests.support.files import read_part_lines
from tests.support.frames import day, collect_sorted_rows

QUERIES = all_queries()
PRIOR_YEAR_DATE = "2013-07-10"


def make_record(station, date, value, time="12:00:00", received="2019-01-01"):
    return station, date, time, value, None, None, received


def make_station_row(station, km_north):
    """Build a row for a station `km_north` kilometres north of the default forecast location."""
    return station, None, None, 55.9 + math.degrees(km_north / 6367), 12.7166


def approx_rows(*rows):
    return [
        tuple(pytest.approx(x, abs=1e-5) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


TWO_STATIONS = {
    "temperature_readings": [
        make_record("A", PRIOR_YEAR_DATE, 20.0),
        make_record("B", PRIOR_YEAR_DATE, 10.0),
    ],
    "stations": [
        make_station_row("A", 0),
        make_station_row("B", 500),
        make_station_row("B", 900),
    ],
    "forecast_targets": [(1, None, 55.9, 12.7166, "2014-07-10")],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_archive(tmp_path, tables))
    )


def test_yearly_max_and_min_outputs_are_sorted_independently(
    run, tmp_path, monkeypatch
):
    monkeypatch.setattr(temperature, "fresh_folder", lambda *_: str(tmp_path / "out"))
    values = [
        (2000, 30.0),
        (2000, -9.0),
        (2001, 25.0),
        (2001, -2.0),
        (2002, 30.0),
        (2002, -2.0),
        (2015, 40.0),
    ]
    run(
        "yearly_extremes",
        temperature_readings=[
            make_record("A", f"{year}-07-01", value) for year, value in values
        ],
    )
    assert read_part_lines(tmp_path / "out" / "yearlymax") == [
        "2000;30.0",
        "2002;30.0",
        "2001;25.0",
    ]
    assert read_part_lines(tmp_path / "out" / "yearlymin") == [
        "2001;-2.0",
        "2002;-2.0",
        "2000;-9.0",
    ]


def test_missing_temperatures_are_imputed_from_nearby_days(run):
    observed_rows = [
        make_record("A", "2000-07-10", 10.0, "12:30:00"),
        make_record("A", "2000-07-12", 20.0),
    ]
    observed_rows += [make_record("A", "2000-07-14", 99.0)]
    missing_value_rows = [
        make_record("A", "2000-07-10", None),
        make_record("B", "2000-07-10", math.nan),
    ]
    assert run(
        "fill_missing_temperatures",
        temperature_readings=observed_rows + missing_value_rows,
    ) == approx_rows(
        ("A", day("2000-07-10"), "12:00:00", 2, 12.689414),
        ("B", day("2000-07-10"), "12:00:00", 0, None),
    )


def test_duplicate_readings_report_latest_value(run):
    versions = [
        (1.0, "2001-01-01"),
        (5.0, "2001-01-01"),
        (1.0, "2002-01-01"),
        (3.0, "2002-01-01"),
    ]
    rows = [
        make_record("A", "2000-07-10", value, "6:00", received)
        for value, received in versions
    ]
    assert run(
        "repeated_readings", temperature_readings=rows, precipitation_readings=rows[:1]
    ) == [("temperature", "A", day("2000-07-10"), "6:00", 4, 3, 1.0, 5.0, 3.0)]


def test_regional_climate_averages_over_days_and_stations(run):
    temperature_rows = [
        ("A", "2000-07-01", 10.0),
        ("A", "2000-07-01", 20.0),
        ("A", "2000-07-02", 17.0),
    ]
    temperature_rows += [("B", "2000-07-01", 0.25)]
    precipitation_rows = [
        ("A", "2000-07-01", 10.0),
        ("A", "2000-07-02", 19.0),
        ("B", "2000-07-01", 29.5),
        ("B", "2000-08-01", 4.0),
    ]
    assert run(
        "regional_monthly_climate",
        temperature_readings=[make_record(*row) for row in temperature_rows],
        precipitation_readings=[make_record(*row) for row in precipitation_rows],
        region_stations=[(station, None, "East") for station in "AAB"],
    ) == [("East", 2000, 7, 10.8, 2, 29.3, 2), ("East", 2000, 8, None, 0, 4.0, 1)]


def test_hottest_days_per_region_are_deduplicated(run):
    rows = [
        make_record("98", f"2000-07-{day_of_month:02d}", float(day_of_month))
        for day_of_month in range(1, 22)
    ] * 2
    rows += [make_record("105", "2001-07-01", 21.0)]
    region_stations = [(station, None, "East") for station in ("98", "98", "105")]
    result = run(
        "hottest_days_per_region",
        temperature_readings=rows,
        region_stations=region_stations,
    )
    assert result[:2] == [
        ("East", 1, "105", day("2001-07-01"), 21.0),
        ("East", 2, "98", day("2000-07-21"), 21.0),
    ]
    assert result[19:] == [("East", 20, "98", day("2000-07-03"), 3.0)]


def test_nearest_stations_require_readings_before_target_date(run):
    distances_km = {"A": 10, "C": 100, "B": 100, "D": 300, "E": 400, "F": 500, "G": 600}
    tables = {
        "stations": [
            *(make_station_row(*entry) for entry in distances_km.items()),
            make_station_row("G", 50),
        ],
        "temperature_readings": [
            make_record("A", "2014-07-10", 1.0),
            *(make_record(s, "2014-07-09", 1.0) for s in "BBCDEFG"),
        ],
    }
    assert run("nearest_reporting_stations", **TWO_STATIONS | tables) == approx_rows(
        (1, 1, "G", 50.0, 1),
        (1, 2, "B", 100.0, 2),
        (1, 3, "C", 100.0, 1),
        (1, 4, "D", 300.0, 1),
        (1, 5, "E", 400.0, 1),
    )


def test_per_station_forecast_uses_only_own_readings(run):
    rows = [
        *TWO_STATIONS["temperature_readings"],
        make_record("A", PRIOR_YEAR_DATE, 10.0, "07:59:00"),
    ]
    assert [
        row
        for row in run("forecast_per_station", temperature_readings=rows)
        if row[2] == 12
    ] == approx_rows(
        ("A", "product", 12, 17.310586),
        ("A", "sum", 12, 15.588799),
        ("B", "product", 12, 10.0),
        ("B", "sum", 12, 10.0),
    )


def test_station_influence_is_fraction_of_total_weight(run):
    assert run("forecast_station_influence", **TWO_STATIONS) == approx_rows(
        ("A", 1, 0.558880, 0.731059), ("B", 1, 0.441120, 0.268941)
    )


def test_backtest_scores_each_observation(run):
    observations = [
        (1, 12, 17.0),
        (1, 12, 17.0),
        (1, 12, 14.0),
        (1, 24, 0.0),
        (2, 12, 0.0),
    ]
    assert run(
        "forecast_backtest", **TWO_STATIONS, target_observations=observations
    ) == approx_rows(
        ("product", 12, 3, 1.310586, 1.310586, 1.928117),
        ("sum", 12, 3, -0.411201, 1.470400, 1.472782),
    )


def test_grid_search_breaks_ties_by_smallest_bandwidth(run):
    scores = run(
        "bandwidth_grid_search", **TWO_STATIONS, target_observations=[(1, 12, 20.0)]
    )
    assert [row[4] for row in scores[::6]] == pytest.approx(
        [0, 2.689414, 5, 4, 4.411201, 5], abs=1e-5
    )
    assert [row[:4] for row in scores if row[5]] == [
        ("product", 100, 10, 2),
        ("sum", 100, 10, 2),
    ]


def test_invalid_lines_are_counted_by_first_validation_error(run):
    raw_lines = ["A;2000-07-01;06:00:00; 1e1 ;x", "", ";x;x;x", "A;2000-02-30;x;x"]
    raw_lines += ["A;2000-07-01;6:00;1", "A;2000-07-01;06:00:00;8,5"]
    lines = [
        (10 + i, "file", "2019-01-01", raw_line) for i, raw_line in enumerate(raw_lines)
    ]
    assert run(
        "validate_reading_files",
        temperature_lines=lines,
        precipitation_lines=lines[4:5],
    ) == [
        ("precipitation", "file", 1, 0, 0, 0, 0, 0, None, True),
        ("temperature", "file", 6, 1, 1, 1, 1, 1, 11, False),
    ]


# The next three tests span 1970-01-01, a boundary between time blocks in a station's series.


def test_quality_job_flags_spikes_and_stuck_sensors(run):
    series = [
        ("1969-12-30", "00:00:00", 0.1, "good"),
        ("1969-12-30", "01:00:00", 10.1, "good"),
        ("1969-12-30", "02:00:00", -9.0, "spike"),
        ("1969-12-30", "12:00:00", 2.0, "stuck"),
        ("1969-12-31", "00:00:00", 2.0, "stuck"),
        ("1969-12-31", "12:00:00", 1.0, "superseded"),
        ("1969-12-31", "12:00:00", 2.0, "stuck"),
        ("1969-12-31", "12:00:00", 2.0, "superseded"),
        ("1969-12-31", "24:00:00", 5.0, "unusable"),
        ("1970-01-01", "00:00:00", 2.0, "stuck"),
        ("1970-01-01", "12:00:01", 2.0, "good"),
        ("1970-01-01", "13:00:00", 30.0, "good"),
    ]
    rows = [make_record("A", date, value, time) for date, time, value, _ in series]
    assert run("temperature_quality_job", temperature_readings=rows) == [
        ("A", day(row[0]), *row[1:]) for row in series
    ]


def test_hourly_series_interpolates_except_across_long_gaps(run):
    rows = [
        make_record("A", "1969-12-31", 0.0, "22:30:00"),
        make_record("A", "1970-01-01", 99.0, "01:00:00", received="2018-01-01"),
        make_record("A", "1970-01-01", 5.0, "01:00:00"),
        make_record("A", "1970-01-01", 9.0, "07:00:01"),
    ]
    assert run("hourly_temperature_series", temperature_readings=rows) == approx_rows(
        ("A", day("1969-12-31"), 23, 1.0, True),
        ("A", day("1970-01-01"), 0, 3.0, True),
        ("A", day("1970-01-01"), 1, 5.0, False),
    )


def test_precipitation_is_classified_by_nearest_temperature_in_time(run):
    temperature_rows = [make_record("A", "1969-12-31", 1.0, "22:00:00")]
    temperature_rows += [
        make_record("A", "1970-01-01", value, "02:00:00") for value in (0.0, 1.1)
    ]
    amounts = {
        "00:00:00": 0.1,
        "00:00:01": 0.2,
        "02:00:00": 0.4,
        "08:00:00": 0.8,
        "08:00:01": 1.6,
        "6:00": 3.2,
    }
    precipitation_rows = [
        make_record("A", "1970-01-01", value, time) for time, value in amounts.items()
    ]
    assert run(
        "snow_and_rain_totals",
        temperature_readings=temperature_rows,
        precipitation_readings=precipitation_rows,
    ) == [("A", 1970, 1, 0.1, 1.4, 4.8, 6, 4)]


def test_heavy_precipitation_events_span_adjacent_grid_cells(run):
    station_coords = {
        "A": (56.0, 13.0),
        "B": (56.9, 13.9),
        "C": (57.0, 14.0),
        "D": (58.0, 14.0),
    }
    amounts = [
        ("A", 1, 10.0),
        ("B", 2, 12.0),
        ("C", 3, 12.0),
        ("C", 4, 9.9),
        ("C", 5, 11.0),
    ]
    amounts += [("D", 3, 40.0), ("E", 3, 50.0)]
    assert run(
        "heavy_precipitation_events",
        precipitation_readings=[
            make_record(station, f"2000-07-0{day_of_month}", value)
            for station, day_of_month, value in amounts
        ],
        stations=[
            (station, None, None, *coords) for station, coords in station_coords.items()
        ],
    ) == [
        ("B", day("2000-07-02"), 12.0, day("2000-07-01"), day("2000-07-03"), 3, 3),
        ("C", day("2000-07-05"), 11.0, day("2000-07-05"), day("2000-07-05"), 1, 1),
        ("D", day("2000-07-03"), 40.0, day("2000-07-03"), day("2000-07-03"), 1, 1),
    ]
