"""Tests for column expressions against exact arithmetic and known values."""

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.functions.dates import day_distance, hour_distance, period_label
from gaugeline.functions.geo import Point, great_circle_km
from gaugeline.functions.numbers import exact_large_sum, exact_sum, rounded_ratio
from gaugeline.functions.parsing import parse_date, parse_hour, parse_number
from tests.support.frames import day, make_df, collect_rows


def test_exact_sum_avoids_float_drift_at_band_boundary(spark):
    df = spark.range(1000, numPartitions=1).select(F.lit(0.1).alias("value"))
    float_total, exact_total = df.agg(F.sum("value"), exact_sum(F.col("value"))).first()
    assert float_total < 100 == exact_total


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([1e12, 0.1, -1e12], 0.1),
        ([2e10, *[0.000001] * 1000], 2e10 + 0.001),
        ([1e303, 1.0], 1e303),
        ([None], None),
    ],
)
def test_exact_large_sum_preserves_precision_without_overflow(spark, values, total):
    df = make_df(spark, zip(values), "value double").coalesce(1)
    assert df.agg(exact_large_sum(F.col("value"))).first()[0] == total


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.decimals(-100_000, 100_000, places=6), min_size=1, max_size=200),
    st.integers(1, 5),
)
def test_exact_sum_matches_decimal_sum_for_any_partitioning(spark, values, partitions):
    df = make_df(
        spark, [(float(value),) for value in values], "value double"
    ).repartition(partitions)
    assert df.agg(exact_sum(F.col("value"))).first()[0] == float(sum(values))


@pytest.mark.parametrize(
    ("value", "total"), [(0.4e-6, 0.0), (2.5e-6, 3e-6), (-2.5e-6, -3e-6), (1e30, 1e30)]
)
def test_exact_sum_rounds_to_six_decimals_and_handles_extreme_values(
    spark, value, total
):
    assert spark.range(1).agg(exact_sum(F.lit(value))).first()[0] == pytest.approx(
        total, rel=1e-15, abs=0
    )


@pytest.mark.parametrize(
    ("rounding", "rule"), [("half_up", ROUND_HALF_UP), ("half_even", ROUND_HALF_EVEN)]
)
def test_rounded_ratio_matches_decimal_tie_breaking(spark, rounding, rule):
    cases = [
        (Decimal(tenths) / 10, divisor)
        for tenths in range(-3000, 3001)
        for divisor in (2, 62)
    ]
    df = make_df(
        spark,
        [(float(total), divisor) for total, divisor in cases],
        "total double, divisor int",
    )
    ratios = collect_rows(
        df.select(rounded_ratio(F.col("total"), F.col("divisor"), 1, rounding))
    )
    assert ratios == [
        (float((total / divisor).quantize(Decimal("0.1"), rule)),)
        for total, divisor in cases
    ]
    assert all(math.copysign(1, ratio) == 1 for (ratio,) in ratios if ratio == 0)


def test_rounded_ratio_is_null_for_zero_divisor(spark):
    assert spark.range(1).select(rounded_ratio(F.lit(1.0), F.lit(0))).first()[0] is None


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            parse_date,
            {"2016-02-29": day("2016-02-29")},
            ["2015-02-29", "2014-7-1", "2014-07", "2014-07-01 ", "0000-01-01"],
        ),
        (
            parse_hour,
            {"00:00:00": 0, "06:59:59": 6, "23:59:59": 23},
            ["24:00:00", "6:00:00", "06:60:00", "06:00:00\n", ""],
        ),
        (
            parse_number,
            {" +1.50 ": 1.5, "1.": 1.0, "-.5": -0.5, "1E2": 100.0},
            ["", "NaN", "1e999", "8,5", "1d", "\t1", "."],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, parse, accepted, rejected):
    df = make_df(
        spark, [(text,) for text in [*accepted, *rejected, None]], "text string"
    )
    assert dict(
        collect_rows(df.select("text", parse(F.col("text"))))
    ) == accepted | dict.fromkeys([*rejected, None])


@pytest.mark.parametrize(
    ("other", "true_km", "swapped_km"),
    [
        ((56.9, 12.7166), 111.125, 108.399),
        ((55.9, 13.7166), 62.301, 111.125),
        ((55.9, 12.7166), 0, 0),
    ],
)
def test_great_circle_distance(spark, other, true_km, swapped_km):
    points = Point.fixed(55.9, 12.7166), Point.fixed(*other)
    distances = (
        spark.range(1)
        .select(great_circle_km(*points), great_circle_km(*points, swap_axes=True))
        .first()
    )
    assert tuple(distances) == pytest.approx((true_km, swapped_km), abs=1e-3)


def test_antipodal_distance_is_half_circumference_and_never_nan(spark):
    latitude = F.col("id") / 100
    distance = great_circle_km(
        Point(latitude, F.lit(0.0)), Point(-latitude, F.lit(180.0))
    )
    assert tuple(
        spark.range(9000).agg(F.min(distance), F.max(distance)).first()
    ) == pytest.approx([math.pi * 6367] * 2)


def test_day_distance_wraps_only_when_circular(spark):
    dates_df = make_df(
        spark,
        [("2014-07-09",), ("2013-07-11",), ("2013-07-10",), ("1950-07-10",)],
        "date date",
    )
    date_cols = F.col("date"), F.lit(day("2014-07-10"))
    distances_df = dates_df.select(
        day_distance(*date_cols), day_distance(*date_cols, circular=True)
    )
    assert collect_rows(distances_df) == [(1, 1), (364, 1), (0, 0), (16, 16)]


def test_hour_distance_wraps_at_midnight(spark):
    pairs_df = make_df(
        spark, [(0, 23), (0, 12), (22, 4), (6, 6), (None, 6)], "a int, b int"
    )
    assert collect_rows(pairs_df.select(hour_distance(F.col("a"), F.col("b")))) == [
        (1,),
        (12,),
        (6,),
        (0,),
        (None,),
    ]


def test_period_labels_are_zero_padded(spark):
    labels_df = spark.range(1).select(
        period_label(F.lit(987)), period_label(F.lit(2014), F.lit(7))
    )
    assert collect_rows(labels_df) == [("0987", "2014-07")]
