"""Test archive builders. All rows, including the malformed lines, are synthetic."""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from gaugeline.sources.archive import SCHEMAS
from tests.support.frames import make_arrow_table, day

PLAIN_IDS = [
    "48213",
    "048213",
    "48213 ",
    " 48213",
    "98",
    "105",
    "Å7",
    "\N{REPLACEMENT CHARACTER}",
    "\N{FOG}",
]
EDGE_CASE_IDS = [
    "",
    "null",
    "a;b",
    'say "hi"',
    "back\\slash",
    "#7",
    "two\nlines",
    "dos\r\nlines",
]
IDS = [*PLAIN_IDS, *EDGE_CASE_IDS]

BOUNDARY_DATES = [
    *(
        "1949-12-31",
        "1959-12-31",
        "1969-12-31",
        "1992-12-31",
        "2000-02-29",
        "2012-02-29",
        "2013-07-10",
    ),
    *("2013-12-31", "2014-03-29", "2014-07-10", "2014-12-31", "2016-12-31"),
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
TIMES = ["00:00:00", "06:00:00", "06:59:59", "12:00:00", "18:30:00", "23:59:59"]
BAD_TIMES = [None, "", "24:00:00", "6:00", "06:00:60", " 06:00:00", "06:00:00\n"]
BAD_VALUES = [None, math.nan, math.inf, -math.inf]

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MALFORMED_LINES = [
    *(
        "",
        ";;;",
        "station;date;time;value",
        "98;2014-07-01;06:00:00",
        "98,2014-07-01,06:00:00,1.0",
    ),
    ";2014-07-01;06:00:00;1.0",
    *(
        f"98;{date};06:00:00;1.0"
        for date in ("2014-02-30", "2014-7-01", "2014-07", " 2014-07-01", "0000-01-01")
    ),
    *(f"98;2014-07-01;{time};31.5" for time in ("", "24:00:00", "6:00:00", "06:00")),
    *(
        f"98;2014-07-01;06:00:00;{value}"
        for value in ("", "NaN", "Infinity", "1e999", "8,5", '"8.8"', "1d", "0x10")
    ),
    *(
        f"98;2014-07-01;06:00:00;{value}"
        for value in (".", "1e", "- 1", "\t1", "\N{MINUS SIGN}1", "1_0", "١")
    ),
]
EDGE_CASE_LINES = [
    f"{BOM}98;2014-07-01;06:00:00;1.0",
    *(
        f"105;2014-07-02;06:00:00;{value}"
        for value in (" +1.50 ", "1.", ".5", "-1E-1", "1e1", '2;"open;quote', "3;;;")
    ),
]


def _generate_records(
    rng: random.Random, count: int, min_value: float, max_value: float
) -> list[tuple]:
    """Generate records near the boundary dates. A third are skewed to one station, and every tenth is resent."""
    rows = []
    for _ in range(count):
        station = (
            "48213" if rng.random() < 1 / 3 else rng.choice([*IDS, "unlisted", None])
        )
        date = day(rng.choice(BOUNDARY_DATES)) + datetime.timedelta(rng.randint(-3, 3))
        delay = datetime.timedelta(rng.choice([1, 45, 46, 700]))
        received_at = datetime.datetime.combine(date, datetime.time(23, 59)) + delay
        time = rng.choice(TIMES if rng.random() < 0.9 else BAD_TIMES)
        value = (
            round(rng.uniform(min_value, max_value), rng.choice([0, 1, 2]))
            if rng.random() < 0.9
            else rng.choice(BAD_VALUES)
        )
        rows.append(
            (
                station,
                date if rng.random() < 0.97 else None,
                time,
                value,
                None,
                None,
                received_at,
            )
        )
    for station, date, time, value, _, _, received_at in rows[::10]:
        resent_at = received_at + datetime.timedelta(rng.choice([0, 0, 1]))
        rows.append(
            (
                station,
                date,
                time,
                rng.choice([value, value, 10.0]),
                "ok",
                "resent",
                resent_at,
            )
        )
    return rows


def _make_raw_lines(records: list[tuple]) -> list[tuple]:
    lines = [*EDGE_CASE_LINES, *MALFORMED_LINES]
    serialized_records = (";".join(map(str, record[:4])) for record in records)
    lines += [line for line in serialized_records if "\n" not in line]
    received_at = datetime.datetime(2019, 1, 2)
    return [
        (2**33 - 7 * index, f"file-{index // 45}", received_at, line)
        for index, line in enumerate(lines)
    ]


def _sample_rows(rng: random.Random, count: int, *column_values: list) -> list[tuple]:
    return [tuple(map(rng.choice, column_values)) for _ in range(count)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small archive with nulls, duplicates, ties, and edge-case station IDs and coordinates."""
    rng = random.Random(7)
    received_at = datetime.datetime(2014, 7, 1)
    temperature = _generate_records(rng, 2500, -12, 30)
    precipitation = _generate_records(rng, 1500, -1, 60)
    temperature.append(
        ("edge", day("2014-06-30"), "12:00:00", 30.0, None, None, received_at)
    )
    temperature.append(
        ("48213", day("2014-07-09"), "12:00:00", 999.9, None, None, received_at)
    )
    temperature.append(
        ("48213", day("1950-07-09"), "12:00:00", -0.0, None, None, received_at)
    )
    precipitation += [
        ("edge", day("2014-06-30"), "12:00:00", 0.1, None, None, received_at)
    ] * 1000
    for records in (temperature, precipitation):
        records += [
            ("98", day(date), "12:00:00", 1.0, None, None, received_at)
            for date in EXTREME_DATES
        ]
    coords = [
        (58.0, 15.0),
        (58.0, 15.0),
        (58.0, 15.0),
        (55.9, 12.7166),
        (90.0, 0.0),
        (10.0, 179.99),
        (10.0, -180.0),
    ]
    coords += [(-55.9, -167.2834), (60.5, 16.0)] + [
        (rng.uniform(55, 69), rng.uniform(11, 24)) for _ in range(7)
    ]
    stations = [
        (station, "name", rng.choice([None, math.nan, 120.0]), *coord)
        for station, coord in zip(IDS, coords)
    ]
    stations += [
        stations[0],
        ("48213", "moved", 5.0, 64.0, 12.0),
        ("silent", None, 1.0, 41.9, 12.5),
    ]
    stations += [
        (None, "no id", 1.0, 59.0, 15.0),
        ("98", "off", 1.0, 999.0, 15.0),
        ("edge", "", 1.0, math.nan, None),
    ]
    regions = ["Velmora", "Velmora", "velmora", "Öst/er=1 %+", "", "007", None]
    register_lines = [
        "id;name;height;lat;lon",
        "98;old;1;58;15",
        '98;"new" ;x; 59.5 ;+1.6e1;more',
        "98;bad;1;58,5;15",
    ]
    register_lines += [
        "48213;;;90;-180",
        "048213;cut;1;58",
        ";none;1;58;15",
        "105;far;1;91;15",
        "",
        "48213 ;;1;56;13",
    ]
    region_lines = [
        f"{BOM}98",
        "48213;Name",
        "48213",
        "98;;x",
        ' 48213;"quoted',
        ";no id",
        "",
        "edge;Å ",
        "48213;Name",
    ]
    return {
        "temperature_readings": temperature,
        "precipitation_readings": precipitation,
        "stations": stations,
        "region_stations": _sample_rows(rng, 50, [*IDS, None], ["name", None], regions),
        "temperature_lines": _make_raw_lines(
            temperature[-900:] + _generate_records(rng, 300, -12, 30)
        ),
        "precipitation_lines": _make_raw_lines(precipitation),
        "station_lines": [
            (2**32 + index, line) for index, line in enumerate(register_lines)
        ][::-1],
        "region_lines": [
            (index, region, line)
            for index, (region, line) in enumerate(
                itertools.product(regions[1:-1], region_lines)
            )
        ],
        "forecast_targets": [
            (1, "near", 58.2, 15.1, "2014-07-10"),
            (2, "the same again", 58.2, 15.1, "2014-07-10"),
            (3, "leap day", 64.0, 12.5, "2012-02-29"),
            (4, "before all readings", 58.0, 15.0, "1900-01-01"),
            (5, "no date", 58.0, 15.0, None),
            (6, "off the globe", 580.0, 15.0, "2014-07-10"),
            (7, None, None, math.nan, "2014-07-10"),
            (2**40, "far south", -80.0, 60.0, "2030-01-01"),
        ],
        "target_observations": _sample_rows(
            rng,
            200,
            [1, 3, 4, 5, 6, 99, 2**40],
            [0, 5, 12, 23, 24, None],
            [4.0, 9.5, *BAD_VALUES],
        ),
    }


def write_archive(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every archive table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
