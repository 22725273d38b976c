"""Tests for text readers, writers and SQL over named tables. All input lines, valid or malformed, are synthetic."""

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from gaugeline.operators.readings import filter_years
from gaugeline.sources import text
from gaugeline.sources.archive import Archive
from gaugeline.sources.delivery import restore_delivery
from gaugeline.sources.results import read_result, write_forecast, write_result
from gaugeline.sources.sql import run_sql
from tests.support.archives import (
    MALFORMED_LINES,
    IDS,
    BOM,
    EDGE_CASE_LINES,
    write_archive,
)
from tests.support.files import read_part_lines, write_lines
from tests.support.frames import (
    day,
    make_df,
    make_station_list_df,
    readings,
    collect_sorted_rows,
)

VALID_LINE = '007 ;2000-07-10;06:30:00; 14.2 ;"extra;fields'
VALID_READING = ("007 ", day("2000-07-10"), 6, 14.2)


def test_malformed_line_fails_read_even_if_filtered_downstream(spark, tmp_path):
    path = write_lines(
        tmp_path / "readings.csv", [VALID_LINE, "7;1900-01-01;06:00:00;n/a"]
    )
    with pytest.raises(
        PySparkException, match=r"Bad line \(bad_number\): 7;1900-01-01"
    ):
        filter_years(text.read_temperature(spark, path), 2000, 2000).count()


def test_strict_read_accepts_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "readings.csv").write_bytes(
        f"{BOM}{VALID_LINE}\r\n007 ;2000-07-10;06:00:00;14.2\r\n".encode()
    )
    assert (
        collect_sorted_rows(text.read_temperature(spark, str(tmp_path)))
        == [VALID_READING] * 2
    )


def test_every_input_line_is_parsed_or_quarantined(spark, tmp_path):
    invalid_lines = [f"{BOM}Station;Date;Time;Reading", *MALFORMED_LINES, ""]
    archived_rows = [
        (index, "file", "2019-01-01", line)
        for index, line in enumerate(invalid_lines + EDGE_CASE_LINES)
    ]
    archive = Archive(
        spark, write_archive(tmp_path, {"temperature_lines": archived_rows})
    )
    restore_delivery(archive, str(tmp_path), ["temperature"])
    quarantine_path = str(tmp_path / "bad")
    assert text.read_temperature(
        spark, str(tmp_path / "temperature"), "drop", quarantine_path
    ).count() == len(EDGE_CASE_LINES)
    assert sorted(
        row.raw_line for row in spark.read.parquet(quarantine_path).collect()
    ) == sorted(invalid_lines)


def test_precipitation_does_not_require_valid_time(spark, tmp_path):
    path = write_lines(tmp_path / "readings.csv", ["7;2000-07-10;noon;0.4"])
    assert collect_sorted_rows(text.read_precipitation(spark, path)) == [
        ("7", day("2000-07-10"), None, 0.4)
    ]
    assert collect_sorted_rows(text.read_temperature(spark, path, "drop")) == []


def test_read_stations_keeps_last_valid_line_across_splits_and_files(spark, tmp_path):
    # Spark reads the largest splits first, so this file is read last.
    write_lines(tmp_path / "0.csv", ["1;earlier file;;59;16"])
    write_lines(tmp_path / "a.csv", [f"{i % 3};entry {i};1;58;15" for i in range(3000)])
    write_lines(tmp_path / "b.csv", ["0;later file;;59;16", "1;off the globe;1;95;15"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        station_rows = collect_sorted_rows(
            text.read_stations(spark, str(tmp_path)).select("station", "station_name")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert station_rows == [
        ("0", "later file"),
        ("1", "entry 2998"),
        ("2", "entry 2999"),
    ]


def test_read_station_list_keeps_duplicates_and_skips_blank_ids(spark, tmp_path):
    path = write_lines(tmp_path / "list.csv", ['07;"Å', "", "07", ";no id", "07;;x"])
    assert collect_sorted_rows(text.read_station_list(spark, path)) == [
        ("07", None),
        ("07", None),
        ("07", '"Å'),
    ]


def test_results_round_trip_and_are_not_overwritten(spark, tmp_path):
    values = [0.1 + 0.2, -1e-300, 1e22, None]
    result_df = readings(
        spark,
        [
            (station, "0950-01-01", None, value)
            for station in [*IDS, None]
            for value in values
        ],
    )
    path = str(tmp_path / "result")
    write_result(result_df, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_result(result_df.limit(1), path)
    with pytest.raises(ValueError, match="mode"):
        write_result(result_df.limit(1), path, mode="overwrite")
    assert collect_sorted_rows(
        read_result(spark, path, result_df.schema)
    ) == collect_sorted_rows(result_df)


def test_write_forecast_partitions_by_kernel(spark, tmp_path):
    rows = [("sum", 0, 1.5), ("product", 0, None)]
    write_forecast(
        make_df(spark, rows, "kernel string, target_hour int, prediction double"),
        str(tmp_path / "out"),
    )
    assert [
        read_part_lines(tmp_path / "out" / f"kernel={kernel}")
        for kernel in ("sum", "product")
    ] == [["0;1.5"], ["0;"]]


def test_run_sql_binds_parameters_and_replaces_views(spark):
    statement = "SELECT count(*) FROM members WHERE station = :station"
    assert (
        run_sql(
            spark,
            statement,
            {"members": make_station_list_df(spark, "A")},
            {"station": "A"},
        ).first()[0]
        == 1
    )
    assert (
        run_sql(
            spark,
            statement,
            {"members": make_station_list_df(spark, "A", "A")},
            {"station": "A"},
        ).first()[0]
        == 2
    )
    assert (
        run_sql(spark, statement, {}, {"station": F.lit("' OR '' = '")}).first()[0] == 0
    )


def test_large_result_is_split_into_files_preserving_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gaugeline.sources.results.ROWS_PER_FILE", 10)
    write_result(spark.range(120, numPartitions=1), str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/part-*"))) == 12
    assert read_part_lines(tmp_path / "out") == list(map(str, range(120)))
