"""Streaming jobs update their results incrementally and recover from crashes without data loss or duplicates."""

from functools import partial
from itertools import accumulate
from operator import sub

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline.forecasting.config import CORRECTED_CONFIG
from gaugeline.forecasting.point import forecast
from gaugeline.operators.readings import usable_readings
from gaugeline.plans.concurrent import map_concurrently
from gaugeline.queries import streams
from gaugeline.sources.archive import Archive
from gaugeline.sources.files import size_in_bytes
from gaugeline.sources.stored import StoredTable
from gaugeline.streaming import aggregates, rollups
from gaugeline.streaming.forecast import track_forecast
from gaugeline.streaming.ingest import QUARANTINE, ingest_lines
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.replay import replay, replay_in_order
from tests.support.compare import assert_same_rows, result_sql, run_duckdb
from tests.support.files import stopped_at_commit
from tests.support.frames import (
    RECORDS_SCHEMA,
    STATIONS_SCHEMA,
    make_arrow_table,
    day,
    make_df,
    make_station_list_df,
    collect_sorted_rows,
)


class MicroBatchSource:
    """A Parquet file source in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder, schema=RECORDS_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.deliveries = 0
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    @property
    def readings(self):
        return usable_readings(self.stream)

    def deliver(self, *rows):
        self.deliveries += 1
        staging_path = self.folder / "_incomplete"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")


def make_record(station, date, value, time="06:00:00", received=None):
    return station, date, time, value, received or date


@pytest.fixture
def inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "inbox")


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"), state_partitions=2)


def run_with_crash_and_restart(
    start_query, job, source, first_batch, second_batch, crash_after_commit=False
):
    """Process the first batch, simulate a crash while committing the second, then restart the query."""
    source.deliver(*first_batch)
    start_query().awaitTermination()
    source.deliver(*second_batch)
    with stopped_at_commit(job.result.path, 1, crash_after_commit):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ingest_is_exactly_once_for_result_and_quarantine_tables(spark, tmp_path, job):
    source = MicroBatchSource(
        spark, tmp_path / "lines", "line_id bigint, raw_line string"
    )
    # Synthetic input lines.
    valid_line = "A;2000-07-01;06:00:00;1.5"
    invalid_line = "A;2000-07-01;06:00:00;n/a"
    run_with_crash_and_restart(
        lambda: ingest_lines(source.stream, job),
        job,
        source,
        [(1, valid_line), (2, "")],
        [(3, valid_line), (4, invalid_line)],
    )
    assert collect_sorted_rows(job.result.read()) == [
        (line_id, "A", day("2000-07-01"), 6, 1.5) for line_id in (1, 3)
    ]
    assert collect_sorted_rows(job.table(QUARANTINE).read()) == [
        (2, "too_short", ""),
        (4, "bad_number", invalid_line),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_late_reading_updates_monthly_mean(job, inbox, after):
    def start_query():
        return aggregates.track_monthly_mean_temperature(
            inbox.readings, job, divisor="observed"
        )

    first_batch = [
        make_record("A", "1965-07-01", 10.0),
        make_record("B", "2014-07-01", 5.0),
    ]
    run_with_crash_and_restart(
        start_query,
        job,
        inbox,
        first_batch,
        [make_record("A", "1965-07-01", 20.0)],
        after,
    )
    inbox.deliver(make_record("A", "1965-07-31", 3.0))
    start_query().awaitTermination()
    assert collect_sorted_rows(job.result.read()) == [
        (1965, 7, "A", 9.0),
        (2014, 7, "B", 5.0),
    ]
    assert job.result.last_written().count() == 1


def test_yearly_records_break_ties_across_batches(job, inbox):
    first_batch = [
        make_record("98", "2000-07-01", 30.0),
        make_record("105", "2000-01-09", -5.0),
    ]
    second_batch = [
        make_record("105", "2000-08-01", 30.0),
        make_record("105", "2000-01-02", -5.0),
    ]
    run_with_crash_and_restart(
        lambda: aggregates.track_yearly_records(inbox.readings, job),
        job,
        inbox,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(job.result.read()) == [
        ("max", 2000, "105", day("2000-08-01"), 30.0),
        ("min", 2000, "105", day("2000-01-02"), -5.0),
    ]


def test_latest_readings_apply_corrections_and_ignore_older_events(job, inbox):
    first_batch = [
        make_record("A", "2000-07-02", 9.0),
        make_record("B", "2000-07-02", 9.0),
    ]
    second_batch = [
        make_record("A", "2000-07-01", 1.0, received="2001-01-01"),
        make_record("B", "2000-07-02", 1.0, received="2001-01-01"),
    ]
    run_with_crash_and_restart(
        lambda: aggregates.track_latest_readings(inbox.stream, job),
        job,
        inbox,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(job.result.read().select("station", "value")) == [
        ("A", 9.0),
        ("B", 1.0),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_monthly_counts_deduplicate_stations_across_batches(job, inbox, after):
    first_batch = [
        make_record("A", "2000-07-01", 10.0),
        make_record("A", "2000-08-01", 10.0),
    ]
    second_batch = [
        make_record("A", "2000-07-02", 11.0),
        make_record("B", "2000-07-02", 11.0),
    ]
    run_with_crash_and_restart(
        lambda: rollups.track_monthly_counts(inbox.readings, job),
        job,
        inbox,
        first_batch,
        second_batch,
        after,
    )
    assert collect_sorted_rows(job.result.read()) == [(2000, 7, 3, 2), (2000, 8, 1, 1)]
    assert job.result.last_written().count() == 1


def get_state_metric_per_batch(query, metric):
    return [
        sum(getattr(state_op, metric) for state_op in progress.stateOperators)
        for progress in query.recentProgress
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("counts", (2000, 7, 301, 300)),
        ("regions", ("East", 2000, 7, 300, 120.1)),
        ("days", ("7", day("2000-07-01"), 2, 150, 0)),
        ("bands", ("7", 150, 120)),
    ],
)
def test_single_row_batch_does_not_update_other_stations(
    spark, job, inbox, no_broadcast, name, expected
):
    stations = [str(i) for i in range(300)]
    regions_df = make_station_list_df(spark, *stations).withColumn(
        "region_name", F.lit("East")
    )
    start_query = {
        "counts": partial(rollups.track_monthly_counts, inbox.readings, job),
        "regions": partial(
            rollups.track_regional_precipitation, inbox.readings, regions_df, job
        ),
        "days": partial(rollups.track_deduplicated_daily_totals, inbox.stream, job),
        "bands": partial(
            rollups.track_stations_in_bands,
            inbox.readings,
            inbox.readings,
            job,
            (0, 120),
        ),
    }[name]
    for batch in (
        [make_record(station, "2000-07-01", 120.0) for station in stations],
        [make_record("7", "2000-07-01", 30.0)],
    ):
        inbox.deliver(*batch)
        query = start_query()
        query.awaitTermination()
    assert sum(
        get_state_metric_per_batch(getattr(query, "main", query), "numRowsUpdated")
    ) in (1, 2)
    assert collect_sorted_rows(job.result.last_written()) == [expected]


def test_regional_means_include_later_batches(spark, job, inbox):
    regions_df = make_station_list_df(spark, "A", "A", "B").withColumn(
        "region_name", F.lit("East")
    )
    first_batch = [make_record("A", "2000-07-01", 10.0)]
    second_batch = [
        make_record("A", "2000-07-02", 19.0),
        make_record("B", "2000-07-02", 29.5),
    ]
    run_with_crash_and_restart(
        lambda: rollups.track_regional_precipitation(inbox.readings, regions_df, job),
        job,
        inbox,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(job.result.read()) == [("East", 2000, 7, 2, 29.3)]


def test_daily_totals_deduplicate_readings_and_store_late_rows_separately(job, inbox):
    on_time_record = make_record(
        "A", "2000-01-01", 1.5, time=None, received="2000-02-15"
    )
    late_record = make_record("A", "2000-01-01", 7.0, received="2000-02-16")
    second_batch = [
        on_time_record,
        late_record,
        make_record("A", "2000-01-01", 2.0, time=None),
    ]
    first_batch = [on_time_record, late_record]
    run_with_crash_and_restart(
        lambda: rollups.track_deduplicated_daily_totals(inbox.stream, job),
        job,
        inbox,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(job.result.read()) == [
        ("A", day("2000-01-01"), 2, 3.5, 2)
    ]
    assert [
        row[3] for row in collect_sorted_rows(job.table(rollups.LATE_ROWS).read())
    ] == [7.0, 7.0]


def test_band_membership_updates_across_batches(spark, tmp_path, job, inbox):
    temperature_source = MicroBatchSource(spark, tmp_path / "temperature")

    def start_query():
        return rollups.track_stations_in_bands(
            temperature_source.readings, inbox.readings, job
        )

    temperature_source.deliver(
        *(make_record(station, "1990-07-01", 26.0) for station in "ABC")
    )
    first_batch = [
        make_record("A", "2000-07-01", 60.0),
        make_record("B", "2000-07-01", 150.0),
        make_record("C", "2000-07-01", 250.0),
    ]
    run_with_crash_and_restart(
        start_query,
        job,
        inbox,
        first_batch,
        [make_record("A", "2000-07-01", 40.0), make_record("C", "2000-07-01", -50.0)],
    )
    assert collect_sorted_rows(job.result.read(version=0)) == [("B", 150.0, 26.0)]
    assert collect_sorted_rows(job.result.read()) == [
        ("A", 100.0, 26.0),
        ("B", 150.0, 26.0),
        ("C", 200.0, 26.0),
    ]
    temperature_source.deliver(make_record("B", "2010-07-01", 30.1))
    start_query().awaitTermination()
    assert [row[0] for row in collect_sorted_rows(job.result.read())] == ["A", "C"]


def test_streaming_forecast_matches_batch_forecast(spark, job, inbox):
    stations_df = make_df(
        spark, [("A", 56.0, 13.0), ("B", 60.0, 15.0)], STATIONS_SCHEMA
    )
    first_batch = [make_record("A", "2014-07-01", 20.0)]
    second_batch = [make_record("B", "2013-06-01", 10.0, "12:00:00")]
    run_with_crash_and_restart(
        lambda: track_forecast(inbox.readings, stations_df, job),
        job,
        inbox,
        first_batch,
        second_batch,
    )
    batch_forecast = collect_sorted_rows(
        forecast(
            usable_readings(make_df(spark, first_batch + second_batch, RECORDS_SCHEMA)),
            stations_df,
            config=CORRECTED_CONFIG,
        )
    )
    assert collect_sorted_rows(job.result.read()) == [
        (kernel, hour, 2, pytest.approx(value))
        for kernel, hour, value in batch_forecast
    ]


def test_closed_days_are_published_once_including_pre_epoch_dates(job, inbox):
    def run_batch_and_collect(*rows):
        inbox.deliver(*rows)
        aggregates.publish_closed_days(
            inbox.stream, job, lateness_days=2
        ).awaitTermination()
        return collect_sorted_rows(job.result.read())

    future_dated_record = make_record("B", "2050-01-01", 0.0, received="1950-01-01")
    expected_closed_days = [("A", day("1950-01-01"), 5.0, 1.0)]
    assert (
        run_batch_and_collect(
            make_record("A", "1950-01-01", 1.0),
            make_record("A", "1950-01-03", 0.0),
            future_dated_record,
        )
        == []
    )
    assert (
        run_batch_and_collect(
            make_record("A", "1950-01-01", 5.0), make_record("A", "1950-01-04", 0.0)
        )
        == expected_closed_days
    )
    assert (
        run_batch_and_collect(make_record("A", "1950-01-01", 30.0))
        == expected_closed_days
    )
    on_time_record, late_record = (
        make_record("B", "2050-01-01", 1.0 * lag, received=f"2050-01-0{1 + lag}")
        for lag in (2, 3)
    )
    assert run_batch_and_collect(on_time_record, late_record)[-1] == (
        "B",
        day("2050-01-01"),
        2.0,
        0.0,
    )


def test_ordered_replay_scans_once_and_evicts_closed_days_from_state(spark, job):
    rows = [
        make_record(station, f"{year}-07-01", 1.0)
        for station in "ABCD"
        for year in range(2000, 2004)
    ]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    records_df = make_df(spark, rows, RECORDS_SCHEMA).mapInArrow(
        count_scanned_rows, RECORDS_SCHEMA
    )
    query = replay_in_order(records_df, job, aggregates.publish_closed_days)
    assert rows_scanned.value == len(rows)
    state_row_counts = list(
        accumulate(
            map(
                sub,
                get_state_metric_per_batch(query, "numRowsUpdated"),
                get_state_metric_per_batch(query, "numRowsRemoved"),
            )
        )
    )
    assert (max(state_row_counts), state_row_counts[-1]) == (8, 4)
    assert job.result.read().count() == 12


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, tmp_path, inbox
):
    job = StreamJob(
        spark, str(tmp_path / "job"), "100 milliseconds", state_partitions=2
    )
    original_conf = spark.conf.getAll
    inbox.deliver(make_record("A", "2000-07-01", 1.0))
    query = aggregates.track_latest_readings(inbox.stream, job)
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        inbox.deliver(make_record("A", "2000-07-02", 2.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result.read().select("value")) == [(2.0,)]
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 2


def test_results_match_duckdb_across_batches_with_compaction(
    spark, sample_archive, monkeypatch
):
    monkeypatch.setattr(streams, "replay", partial(replay, batches=5))
    monkeypatch.setattr(
        "gaugeline.streaming.job.StoredTable", partial(StoredTable, max_folders=3)
    )
    queries = [
        streams.stream_monthly_counts,
        streams.stream_regional_precipitation,
        streams.stream_deduplicated_daily_total,
        streams.stream_stations_in_bands,
        streams.stream_kernel_forecast,
    ]
    results = map_concurrently(
        spark, lambda query: query(spark, sample_archive).toArrow(), queries
    )
    for query, result in zip(queries, results):
        assert_same_rows(result, run_duckdb(result_sql(query), sample_archive))


def test_replay_produces_multiple_batches_and_streams_large_table_in_place(
    spark, sample_archive, tmp_path
):
    sample = Archive(spark, sample_archive)
    multi_file_archive = Archive(spark, str(tmp_path))
    sample.table("temperature_lines").repartition(12).write.parquet(
        multi_file_archive.path("temperature_lines")
    )
    for i, archive in enumerate((sample, multi_file_archive)):
        job = StreamJob(spark, str(tmp_path / f"job-{i}"))
        file_paths_df = replay(archive, "temperature_lines", ["line_id"]).select(
            "_metadata.file_path"
        )
        job.start(file_paths_df, job.result.append).awaitTermination()
        assert job.result.version() == 2
        assert job.result.read().count() == sample.table("temperature_lines").count()
    assert str(tmp_path) in job.result.read().first().file_path

    job = StreamJob(spark, str(tmp_path / "limited"))
    table_bytes = size_in_bytes(spark, multi_file_archive.path("temperature_lines"))
    size_limited_df = replay(
        multi_file_archive,
        "temperature_lines",
        ["line_id"],
        batch_bytes=table_bytes // 5,
    )
    job.start(size_limited_df, job.result.append).awaitTermination()
    assert job.result.version() == 5
