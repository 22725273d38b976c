"""Tests for operator edge cases and options, using inputs small enough to verify by hand."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import features, ordering, precipitation, temperature
from gaugeline.operators.climatology import network_temperature_series, warm_spells
from gaugeline.operators.quality import repeated_readings, station_coverage
from gaugeline.operators.readings import (
    as_readings,
    exclude_calendar_days,
    history_until,
)
from gaugeline.operators.regions import (
    regional_monthly_precipitation,
    regional_warming_trend,
)
from gaugeline.operators.stations import (
    attach_station_distance,
    join_station_list,
    restrict_to_stations,
)
from gaugeline.operators.weather import stations_in_bands
from tests.support.frames import (
    RECORDS_SCHEMA,
    day,
    make_df,
    collect_rows,
    make_station_list_df,
    get_query_plan,
    readings,
    collect_sorted_rows,
)


def test_as_readings_casts_columns_and_drops_invalid_rows(spark):
    rows = [
        (7, "2014-07-01", "1.5", 6),
        (7, "2014-07-01", "2", 24),
        (None, "2014-07-01", "1", 6),
    ]
    rows += [
        (7, "never", "1", 6),
        (7, "2014-07-01", "NaN", 6),
        (7, "2014-07-01", "warm", 6),
    ]
    raw_df = make_df(spark, rows, "id int, taken string, degrees string, hour int")
    typed_df = as_readings(raw_df, "id", "taken", "degrees", "hour")
    assert collect_sorted_rows(typed_df) == [
        ("7", day("2014-07-01"), None, 2.0),
        ("7", day("2014-07-01"), 6, 1.5),
    ]
    assert (
        as_readings(raw_df, "id", "taken", F.col("hour") / 2).schema == typed_df.schema
    )


def test_year_ranges_are_inclusive(spark):
    rows = [
        ("A", "1949-12-31", 40.0),
        ("A", "1950-01-01", -5.0),
        ("A", "2014-12-31", 3.0),
        ("A", "2015-01-01", 41.0),
    ]
    assert collect_sorted_rows(temperature.yearly_max(readings(spark, rows))) == [
        (1950, -5.0),
        (2014, 3.0),
    ]
    assert temperature.yearly_min(readings(spark, rows), years=None).count() == 4


def test_yearly_extremes_break_ties_by_smallest_station_id(spark):
    tied_df = readings(
        spark,
        [
            ("A", "2000-06-01", 20.0),
            ("C", "2000-06-01", 30.0),
            ("B", "2000-06-02", 30.0),
        ],
    )
    assert collect_sorted_rows(temperature.yearly_max_with_station(tied_df)) == [
        (2000, "B", 30.0)
    ]
    assert collect_sorted_rows(
        temperature.yearly_max_with_station(tied_df, pick="first")
    ) == [(2000, "A", 30.0)]
    assert collect_sorted_rows(temperature.yearly_min_with_station(tied_df)) == [
        (2000, "A", 20.0)
    ]


def test_monthly_counts_use_inclusive_threshold_and_omit_months_below_it(spark):
    june_rows = [("A", "2000-06-01", value) for value in (9.9, 10.0, 10.1)] + [
        ("B", "2000-06-01", 10.0)
    ]
    readings_df = readings(spark, [*june_rows, ("A", "2000-01-01", -3.0)])
    assert collect_sorted_rows(temperature.monthly_reading_count(readings_df)) == [
        (2000, 6, 3)
    ]
    assert collect_sorted_rows(temperature.monthly_station_count(readings_df)) == [
        (2000, 6, 2)
    ]


@pytest.mark.parametrize(
    ("divisor", "full_month", "lone_reading"),
    [(62, 14.5, 1.0), ("observed", 15.0, 31.0)],
)
def test_monthly_mean_divisors(spark, divisor, full_month, lone_reading):
    june_rows = [
        ("A", f"2000-06-{day_of_month:02d}", value)
        for day_of_month in range(1, 31)
        for value in (10.0, 20.0)
    ]
    means_df = temperature.monthly_mean_temperature(
        readings(spark, [*june_rows, ("B", "2000-06-01", 31.0)]), divisor=divisor
    )
    assert collect_sorted_rows(means_df) == [
        (2000, 6, "A", full_month),
        (2000, 6, "B", lone_reading),
    ]


def test_leap_year_february_requires_29_days_to_be_complete(spark):
    rows = [
        ("A", f"{year}-02-{day_of_month:02d}", 1.0)
        for year in (2011, 2012)
        for day_of_month in range(1, 29)
    ]
    monthly_df = temperature.monthly_mean_observed_days(readings(spark, rows))
    assert collect_sorted_rows(monthly_df.select("year", "complete")) == [
        (2011, True),
        (2012, False),
    ]


def test_bands_are_inclusive_and_apply_to_maxima(spark):
    first_day, second_day = "2000-06-01", "2000-06-02"
    temp_rows = [
        ("A", first_day, 25.0),
        ("B", first_day, 30.0),
        ("C", first_day, 27.0),
        ("C", second_day, 30.1),
        ("D", first_day, 27.0),
    ]
    precip_rows = [
        ("A", first_day, 60.0),
        ("A", first_day, 40.0),
        ("B", first_day, 200.0),
        ("C", first_day, 150.0),
    ]
    precip_rows += [("D", first_day, 60.0), ("D", second_day, 60.0)]
    result_df = stations_in_bands(
        readings(spark, temp_rows), readings(spark, precip_rows)
    )
    assert collect_rows(result_df) == [("B", 200.0, 30.0), ("A", 100.0, 25.0)]


@pytest.mark.parametrize(("rounding", "mean"), [("half_up", 29.3), ("half_even", 29.2)])
def test_regional_mean_ignores_non_reporting_duplicate_and_unlisted_stations(
    spark, rounding, mean
):
    precip_rows = [
        ("A", "2016-05-01", 10.0),
        ("A", "2016-05-02", 19.0),
        ("B", "2016-05-01", 29.5),
        ("Z", "2016-05-01", 500.0),
    ]
    means_df = regional_monthly_precipitation(
        readings(spark, precip_rows),
        make_station_list_df(spark, "A", "A", "B", "C"),
        rounding=rounding,
    )
    assert collect_rows(means_df) == [(2016, 5, mean)]


def test_only_join_station_list_fans_out_on_duplicate_keys(spark):
    readings_df = readings(spark, [("A", "2000-01-01", 1.0), ("B", "2000-01-01", 2.0)])
    station_list_df = make_station_list_df(spark, "A", "A", None)
    distances_df = make_df(
        spark,
        [("A", 5.0), ("A", 3.0), ("B", None)],
        "station string, distance_km double",
    )
    assert join_station_list(readings_df, station_list_df).count() == 2
    assert restrict_to_stations(readings_df, station_list_df).count() == 1
    assert collect_sorted_rows(
        attach_station_distance(readings_df, distances_df).select(
            "station", "distance_km"
        )
    ) == [("A", 3.0)]


def test_sort_order_is_deterministic(spark):
    yearly_df = make_df(
        spark, [(2002, 30.0), (1975, 36.0), (1983, 30.0)], "year int, top double"
    )
    assert [
        year
        for year, _ in collect_rows(
            ordering.order_by_measure(yearly_df, "top", ["year"])
        )
    ] == [1975, 1983, 2002]
    assert [
        year
        for year, _ in collect_rows(ordering.top_k(yearly_df, "top", ["year"], k=2))
    ] == [1975, 1983]
    assert collect_rows(
        ordering.order_by_station(make_station_list_df(spark, "105260", "98180"))
    ) == [("98180",), ("105260",)]


@pytest.mark.parametrize(
    ("rule", "include_target_day", "kept"),
    [
        ("feb_or_29th", True, ["03-30", "07-10"]),
        ("leap_day", False, ["02-10", "03-29", "03-30"]),
        ("none", False, ["02-10", "02-29", "03-29", "03-30"]),
    ],
)
def test_history_filters(spark, rule, include_target_day, kept):
    dates = ("02-10", "02-29", "03-29", "03-30", "07-10", "07-11")
    readings_df = readings(spark, [("A", f"2012-{date}", 1.0) for date in dates])
    history_df = exclude_calendar_days(
        history_until(readings_df, day("2012-07-10"), include_target_day), rule
    )
    assert [f"{row[1]:%m-%d}" for row in collect_sorted_rows(history_df)] == kept


def test_weighted_mean_skips_nulls_and_is_null_for_zero_total_weight(spark):
    rows = [("A", 10.0, 1.0), ("A", 20.0, 3.0), ("A", None, 9.0), ("B", 5.0, 0.0)]
    df = make_df(spark, rows, "key string, v double, w double")
    assert collect_sorted_rows(features.weighted_mean(df, "v", "w", ["key"])) == [
        ("A", 17.5),
        ("B", None),
    ]
    assert collect_sorted_rows(features.weighted_mean(df, "v", "w")) == [(17.5,)]


def test_sums_and_counts_merge_by_column_name(spark):
    sums_df = make_df(
        spark, [("A", 6.0), ("A", 3.0), ("B", 1.0)], "key string, total double"
    )
    counts_df = make_df(spark, [(2, "A"), (4, "C")], "count bigint, key string")
    merged_df = precipitation.merge_sum_and_count(sums_df, counts_df, ["key"])
    assert collect_sorted_rows(merged_df) == [
        ("A", 9.0, 2, 4.5),
        ("B", 1.0, None, None),
        ("C", None, 4, None),
    ]


def test_wettest_span_can_start_in_previous_year(spark):
    precip_df = readings(
        spark,
        [("A", "1999-12-28", 50.0), ("A", "1999-12-29", 7.0), ("A", "2000-01-02", 1.0)],
    )
    assert collect_sorted_rows(precipitation.wettest_spans(precip_df)) == [
        ("A", 1999, 57.0, day("1999-12-29"), 2),
        ("A", 2000, 8.0, day("2000-01-02"), 2),
    ]


def test_warm_spell_crosses_year_boundary_but_ends_on_cool_or_missing_day(spark):
    values_by_date = {
        "1999-12-31": 10.0,
        "2000-01-01": 12.0,
        "2000-01-02": 9.9,
        "2000-01-03": 11.0,
        "2000-01-05": 11.0,
    }
    spells_df = warm_spells(
        readings(spark, [("A", date, value) for date, value in values_by_date.items()])
    )
    assert [row[3:] for row in collect_sorted_rows(spells_df)] == [
        (2, 12.0),
        (1, 11.0),
        (1, 11.0),
    ]


def test_new_cold_station_does_not_bias_temperature_trend(spark):
    mild_rows = [("mild", f"{year}-06-01", 15.0) for year in (2000, 2001, 2002)]
    readings_df = readings(
        spark, mild_rows + [("cold", f"{year}-06-01", 5.0) for year in (2001, 2002)]
    )
    series = collect_sorted_rows(network_temperature_series(readings_df))
    assert [row[3] for row in series] == [15.0, 10.0, 10.0]
    assert series[0][4] == pytest.approx(series[2][4], abs=1e-5)
    regions_df = make_station_list_df(spark, "mild", "cold").withColumn(
        "region_name", F.lit("R")
    )
    assert collect_sorted_rows(regional_warming_trend(readings_df, regions_df)) == [
        ("R", 5, 0.0)
    ]


def test_coverage_finds_gaps_of_any_length_at_any_offset(spark):
    start = (F.col("id") % 70).cast("int")
    gap = F.floor(F.col("id") / 70).cast("int")
    cases_df = spark.range(70 * 140).withColumns(
        {"station": F.col("id").cast("string"), "start": start, "gap": gap}
    )
    offsets = F.array(F.lit(0), F.lit(1), F.col("gap") + 2)
    records_df = cases_df.withColumn("offset", F.explode(offsets)).withColumns(
        {
            "obs_date": F.date_add(
                F.lit(day("1969-11-01")), F.col("start") + F.col("offset")
            ),
            "value": F.lit(1.0),
        }
    )
    coverage_df = station_coverage(records_df, make_station_list_df(spark)).join(
        cases_df, "station"
    )
    matches_expected = "longest_gap = gap AND observed_days = 3 AND datediff(last_day, first_day) = gap + 2"
    assert coverage_df.filter(matches_expected).count() == 70 * 140


@pytest.mark.parametrize(
    "call",
    [
        lambda df: temperature.yearly_max_with_station(df, pick="any"),
        lambda df: temperature.monthly_mean_temperature(df, divisor=0),
        lambda df: temperature.monthly_mean_temperature(df, rounding="down"),
        lambda df: exclude_calendar_days(df, "weekends"),
        lambda df: features.with_gaussian_weight(df, "value", -1, "weight"),
        lambda df: features.with_combined_weight(df, ["value"], "max"),
        lambda df: features.expand_target_hours(df, [24]),
        lambda df: precipitation.wettest_spans(df, days=0),
    ],
)
def test_invalid_options_fail_fast(spark, call):
    with pytest.raises(ValueError):
        call(readings(spark, []))


def test_finds_duplicates_across_partitions_without_shuffling_raw_records(
    spark, no_broadcast, tmp_path
):
    received_at = "2000-02-01"
    resent_at = "2000-02-02"
    unique_rows = [
        ("A", f"2000-01-{n:02}", f"{hour:02}:00:00", 1.0, received_at)
        for n in range(1, 32)
        for hour in range(24)
    ]
    hot_key_rows = [
        ("B", "1960-01-01", "noon", float(n % 3), received_at) for n in range(500)
    ]
    resent_rows = [
        ("A", "2000-01-09", "06:00:00", -2.0, resent_at),
        ("B", "1960-01-01", "noon", 1.0, resent_at),
    ]
    for rows in (unique_rows + hot_key_rows, hot_key_rows, resent_rows):
        make_df(spark, rows, RECORDS_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path), mode="append"
        )
    records_df = spark.read.parquet(str(tmp_path)).withColumn(
        "bucket", F.lit(None).cast("string")
    )
    assert records_df.rdd.getNumPartitions() > 1

    duplicates_df = repeated_readings(records_df, by=["bucket"])
    plan = get_query_plan(duplicates_df)
    assert not re.search("Join|ExistingRDD", plan)
    assert (
        plan.count("FileScan") == 1 and "MapInArrow" in plan.rpartition("Exchange")[2]
    )
    assert collect_sorted_rows(duplicates_df) == [
        (None, "A", day("2000-01-09"), "06:00:00", 2, 2, -2.0, 1.0, -2.0),
        (None, "B", day("1960-01-01"), "noon", 1001, 3, 0.0, 2.0, 1.0),
    ]
