"""Tests for batch job outputs, failure handling and recovery. All input lines are synthetic."""

import re

import pytest
from pyspark.errors import PySparkException

from gaugeline.jobs import deliveries, monthly_totals, stores
from gaugeline.jobs.climate_report import (
    MEASURES,
    ReportSettings,
    climate_report_top_rows,
    run_climate_report,
)
from gaugeline.jobs.kernel_forecast import run_kernel_forecast
from gaugeline.sources.stored import StoredTable
from tests.support.files import (
    read_part_lines,
    stopped_at_commit,
    write_sample_delivery,
    write_lines,
)
from tests.support.frames import (
    RECORDS_SCHEMA,
    day,
    make_df,
    get_query_plan,
    readings,
    collect_sorted_rows,
)


@pytest.fixture
def delivery(tmp_path):
    return write_sample_delivery(tmp_path / "in")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_climate_report_writes_seven_sorted_results(spark, delivery, tmp_path):
    run_climate_report(spark, delivery, str(tmp_path / "out"), ReportSettings("East"))
    assert {name: read_part_lines(tmp_path / "out" / name) for name in MEASURES} == {
        "yearly_max": ["2001;31.0", "2000;26.0"],
        "yearly_min": ["2000;12.0", "2001;-3.1"],
        "warm_readings": ["2000;7;2", "2001;7;1"],
        "warm_stations": ["2000;7;1", "2001;7;1"],
        "monthly_mean": ["2001;7;B;1.0", "2000;7;A;0.6", "2001;1;B;-0.1"],
        "bands": ["A;100.0;26.0"],
        "regional_precipitation": ["2000;8;4.0", "2000;7;50.3"],
    }


def test_climate_report_fails_before_writing_if_any_output_exists(
    spark, delivery, tmp_path
):
    write_lines(tmp_path / "out" / "bands" / "part-0", ["earlier"])
    with pytest.raises(FileExistsError, match="bands"):
        run_climate_report(
            spark, delivery, str(tmp_path / "out"), ReportSettings("East")
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["bands"]
    assert read_part_lines(tmp_path / "out" / "bands") == ["earlier"]


def test_climate_report_fails_before_writing_on_malformed_line(
    spark, delivery, tmp_path
):
    write_lines(tmp_path / "in" / "precipitation" / "more.csv", ["A;2000-07-01"])
    with pytest.raises(PySparkException, match="too_short"):
        run_climate_report(
            spark, delivery, str(tmp_path / "out"), ReportSettings("East")
        )
    assert not (tmp_path / "out").exists()


def test_top_rows_registers_inputs_as_sql_views(spark, delivery):
    top_rows = climate_report_top_rows(spark, delivery, ReportSettings("East"), k=1)
    assert collect_sorted_rows(top_rows["yearly_max"]) == [(2001, "B", 31.0, 1)]
    assert spark.sql("SELECT count(*) FROM delivered_temperature").first()[0] == 4


def test_forecast_job_labels_hours_and_does_not_overwrite(spark, delivery, tmp_path):
    run_kernel_forecast(spark, delivery, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        run_kernel_forecast(spark, delivery, str(tmp_path / "out"))
    for kernel in ("sum", "product"):
        hours = [
            int(line.split(";")[0])
            for line in read_part_lines(tmp_path / "out" / f"kernel={kernel}")
        ]
        assert hours == [0, *range(4, 24, 2)]


def test_forecast_job_can_rerun_after_failing_on_invalid_line(
    spark, delivery, tmp_path
):
    write_lines(tmp_path / "in" / "stations" / "more.csv", ["C;Nowhere;1;999;999"])
    with pytest.raises(PySparkException, match="bad_position"):
        run_kernel_forecast(spark, delivery, str(tmp_path / "out"))
    assert (
        run_kernel_forecast(
            spark, delivery, str(tmp_path / "out"), on_bad="drop"
        ).count()
        == 22
    )


def test_rebuilding_tables_does_not_duplicate_rows(spark, table, tmp_path):
    temp_df = readings(spark, [("007 ", "2000-07-01", 15.0)] * 2)
    precip_df = readings(spark, [("007 ", "2001-01-01", 0.0)])
    for _ in range(2):
        stores.build_readings_store(temp_df, precip_df, table)
        assert table.read().count() == 3
    assert list(tmp_path.glob("table/data/*/measure=precipitation/year=2001/part-*"))
    for _ in range(2):
        stores.build_daily_weather(temp_df, precip_df, table)
        assert table.read().count() == 2


def test_merge_is_atomic_and_idempotent(spark, table):
    archived_rows = [
        (station, "2000-07-01", "06:00:00", 1.0, "2000-07-03") for station in "ABC"
    ]
    archived_rows += [("A", "2000-07-01", "06:00:00", 9.0, "2000-07-02")]
    raw_lines = [
        "B;2000-07-01;06:00:00;1",
        "C;2000-07-01;06:00:00;8",
        "C;2000-07-01;06:00:00;2",
        "D;2000-07-01;06:00:00;3",
    ]
    lines_df = make_df(spark, enumerate(raw_lines), "line_id bigint, raw_line string")

    def collect_outcomes():
        return [
            (row[0], *row[3:])
            for row in collect_sorted_rows(deliveries.read_merge_outcomes(table))
        ]

    deliveries.init_current_values_table(
        make_df(spark, archived_rows, RECORDS_SCHEMA), table
    )
    with stopped_at_commit(table.path, 1):
        deliveries.merge_delivery(lines_df, table, 1)
    assert [row[3] for row in collect_sorted_rows(table.read())] == [1.0, 1.0, 1.0]

    for _ in range(2):
        deliveries.init_current_values_table(
            make_df(spark, archived_rows, RECORDS_SCHEMA), table
        )
        deliveries.merge_delivery(lines_df, table, 1)
        assert collect_outcomes() == [
            ("A", 1, "kept"),
            ("B", 1, "unchanged"),
            ("C", 2, "updated"),
            ("D", 3, "inserted"),
        ]
    deliveries.merge_delivery(lines_df, table, 2)
    assert [row[2] for row in collect_outcomes()] == [
        "kept",
        "unchanged",
        "unchanged",
        "unchanged",
    ]
    assert [row[3] for row in collect_sorted_rows(table.read())] == [1.0, 1.0, 2.0, 3.0]


def test_monthly_totals_resume_from_first_uncommitted_load(spark, table):
    values_by_arrival_time = {
        "2014-06-30 23:59:59": 0.1,
        "2014-07-01 00:00:00": 0.2,
        "2016-03-01 00:00:00": 0.4,
    }
    rows = [
        ("A", "2014-06-01", None, value, received_at)
        for received_at, value in values_by_arrival_time.items()
    ]
    records_df = make_df(
        spark,
        [*rows, ("B", "2014-06-01", None, 5.0, "2014-06-02 00:00:00")],
        RECORDS_SCHEMA,
    )
    cutoffs = [day("2014-07-01"), day("2015-01-01")]
    monthly_totals.refresh_monthly_totals(records_df, table, cutoffs[:1])
    assert collect_sorted_rows(table.read())[0] == ("A", 2014, 6, 0.1, 1, 1)
    with stopped_at_commit(table.path, 3):
        monthly_totals.refresh_monthly_totals(records_df, table, cutoffs, catch_up=True)
    assert collect_sorted_rows(table.read())[0] == ("A", 2014, 6, 0.3, 2, 2)
    for _ in range(2):
        monthly_totals.refresh_monthly_totals(records_df, table, cutoffs, catch_up=True)
        assert collect_sorted_rows(table.read()) == [
            ("A", 2014, 6, 0.7, 3, 3),
            ("B", 2014, 6, 5.0, 1, 1),
        ]
    assert table.last_written().count() == 1


def test_out_of_order_delivery_merges_without_overwriting_newer_values(spark, table):
    def run_merge(delivery_number, stations):
        raw_lines = [
            f"{station};2000-07-01;06:00:00;{delivery_number}" for station in stations
        ]
        deliveries.merge_delivery(
            make_df(spark, enumerate(raw_lines), "line_id bigint, raw_line string"),
            table,
            delivery_number,
        )

    archived_rows = [
        (*row, "06:00:00", 0.0, "2001-01-01")
        for row in (("A", "2000-07-01"), ("D", "1990-07-01"))
    ]
    deliveries.init_current_values_table(
        make_df(spark, archived_rows, RECORDS_SCHEMA), table
    )
    with stopped_at_commit(table.path, 1):
        run_merge(1, "AB")
    run_merge(2, "BC")
    for _ in range(2):
        run_merge(1, "AB")
        assert collect_sorted_rows(table.read().select("station", "value")) == [
            ("A", 1),
            ("B", 2),
            ("C", 2),
            ("D", 0),
        ]
    assert [
        row[-1] for row in collect_sorted_rows(deliveries.read_merge_outcomes(table))
    ] == ["updated", "kept", "kept", "kept"]


def test_current_values_table_avoids_one_file_per_task_and_year(spark, table):
    reading_keys = [
        (f"S{i}", f"{year}-07-01", "06:00:00")
        for i in range(50)
        for year in range(1990, 2010)
    ]
    lines_df = make_df(
        spark,
        enumerate(";".join([*key, "2"]) for key in reading_keys),
        "line_id bigint, raw_line string",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        deliveries.init_current_values_table(
            make_df(
                spark,
                [(*key, 1.0, "2010-01-01") for key in reading_keys],
                RECORDS_SCHEMA,
            ),
            table,
        )
        assert len(table.last_written().inputFiles()) < 20 + 8
        deliveries.merge_delivery(lines_df, table, 1)
        assert len(table.last_written().inputFiles()) == 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_refresh_with_new_records_or_cutoffs_does_not_double_count(spark, table):
    arrival_times = [
        "2014-06-02",
        "2015-03-01",
        "2015-03-01 00:00:00.000001",
        "2016-06-01",
        "2017-01-01",
    ]

    def refresh_and_collect(num_records, *cutoffs, catch_up=True):
        rows = [
            ("A", "2014-06-01", None, 2.0**i, received_at)
            for i, received_at in enumerate(arrival_times[:num_records])
        ]
        monthly_totals.refresh_monthly_totals(
            make_df(spark, rows, RECORDS_SCHEMA),
            table,
            list(map(day, cutoffs)),
            catch_up,
        )
        return collect_sorted_rows(table.read().select("monthly_prec", "readings"))

    assert refresh_and_collect(2, "2015-01-01") == [(3.0, 2)]
    assert refresh_and_collect(3, "2015-01-01") == [(7.0, 3)]
    assert refresh_and_collect(3, "2014-07-01", "2015-01-01", "2015-02-01") == [
        (7.0, 3)
    ]
    assert refresh_and_collect(4, "2099-01-01", catch_up=False) == [(15.0, 4)]
    assert refresh_and_collect(5, "2099-01-01") == [(31.0, 5)]


def test_out_of_order_loads_are_idempotent_and_prune_year_partitions(
    spark, table, tmp_path
):
    monthly_totals.apply_load(
        readings(spark, [("A", "2000-07-01", 1.0), ("A", "2010-07-01", 1.0)]), table, 2
    )
    [other_year_file] = tmp_path.glob("table/data/*/year=2000/part-*")
    original_bytes = other_year_file.read_bytes()
    # Corrupt the file so that the load fails if it reads this partition.
    other_year_file.write_bytes(b"not Parquet")
    for _ in range(2):
        monthly_totals.apply_load(readings(spark, [("A", "2010-07-02", 2.0)]), table, 1)
    other_year_file.write_bytes(original_bytes)
    assert collect_sorted_rows(table.read()) == [
        ("A", 2000, 7, 1.0, 1, 2),
        ("A", 2010, 7, 3.0, 2, 2),
    ]
    assert re.search(
        r"PartitionFilters: \[\(isnull\(year#\d+L\) OR \(year#\d+L = 2010",
        get_query_plan(table.read()),
    )
