"""Edge-case rows that conform to the input schemas. All test data here is synthetic, including the malformed values."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from acrewatch.sources.inputs import table_path
from acrewatch.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    INF,
    NAN,
    as_arrow,
    county,
    utc_timestamp,
    record,
    response,
    site,
    square,
)

FIRST_ID = 900_000

# Timestamps at the boundaries of the analysis period, July, a year and a week.
EDGE_TIMES = [
    "2015-03-31T23:59:59.999999",
    "2015-04-01",
    "2019-06-30T23:59:59.999999",
    "2019-07-01",
    "2019-07-31T23:59:59",
    "2019-12-31T23:30:00",
    "2020-02-29T12:00:00",
    "2024-09-30T23:59:59.999999",
    "2024-10-01",
    "1969-12-28T23:59:59.5",
]


def _sites() -> list[dict]:
    valid_coords = [
        (0.0, 0.0),
        (0.0, 0.0),
        (0.02, 0.01),
        (0.06, 0.06),
        (-0.045, 0.0),
        (0.5, 0.5),
        (2.5, 0.5),
        (1.0, 0.0),
    ]
    invalid_coords = [
        (1e300, 1e300),
        (INF, 0.0),
        (0.0, -INF),
        (NAN, NAN),
        (None, 0.0),
        (179.97, 89.97),
        (-180.0, 0.0),
    ]
    return [
        site(FIRST_ID + i, *coords)
        for i, coords in enumerate(valid_coords + invalid_coords)
    ] + [site(-5, 0.02, 0.01)]


def _pixels(
    rng: random.Random, prefix: str, count: int, ranges: dict[str, tuple[float, float]]
) -> list[dict]:
    """Generate pixel rows around the origin, with scenes spanning multiple dates, tiles and cloud cover values."""
    timestamps = [utc_timestamp(text) for text in EDGE_TIMES]
    timestamps += [
        utc_timestamp("2016-01-01") + timedelta(hours=rng.randrange(60_000))
        for _ in range(150)
    ]
    offsets = [
        0.0,
        -0.0,
        0.01,
        -0.01,
        0.03,
        -0.03,
        0.030000000000000002,
        0.05,
        0.09,
        0.4,
        2000.0,
    ]
    rows = []
    for i in range(count):
        scene = rng.randrange(len(timestamps))
        ts = timestamps[scene] if rng.random() < 0.85 else rng.choice(timestamps)
        row = {
            "scene_id": f"{prefix}{'zÉ😀～'[scene % 4]}{scene}",
            "tile": rng.choice(["X1", "X1", "x1"]),
            "ts": ts,
        }
        row |= {"lon": rng.choice(offsets), "lat": rng.choice(offsets[:5])}
        row |= {
            "ingested_at": utc_timestamp("2015-01-01")
            + timedelta(days=rng.randrange(3_900), seconds=i)
        }
        row |= {"instrument_mode": rng.choice(["IW", "IW", "iw", "EW", None])}
        for column, bounds in ranges.items():
            row[column] = (
                rng.uniform(*bounds)
                if rng.random() < 0.85
                else rng.choice([None, NAN, INF, -INF, 0.0, 50.0])
            )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _scenes() -> list[dict]:
    footprints = [
        (-180.0, -90.0, 180.0, 90.0),
        (-1e308, -1e308, 1e308, 1e308),
        (0.03, 0.03, 0.03, 0.03),
        (-0.03, -0.03, 0.03, 0.03),
        (0.01, 0.01, -0.01, -0.01),
        (-INF, -1.0, INF, 1.0),
        (-1.0, -1.0, NAN, 1.0),
        (-120.0, 36.0, 5.0, 36.001),
    ]
    return [
        {
            "scene_id": f"O{'zÉ😀～'[i % 4]}{i}",
            "sensor": ["optical", "radar"][i % 2],
            "tile": "X1",
            "cloud_pct": 1.0,
        }
        | {
            "ts": utc_timestamp("2020-07-01"),
            **dict(zip(("xmin", "ymin", "xmax", "ymax"), footprint)),
        }
        for i, footprint in enumerate(footprints)
    ] * 2


def _boundaries() -> list[dict]:
    exterior = square(-1, -1, 2)
    hole = square(0.25, 0.25, 0.5)
    polygons = [
        ([exterior, hole], "Elm"),
        ([exterior[::-1], hole[:-1]], "Old Elm"),
        ([exterior, hole], None),
        ([hole], "Élan d'Or"),
        ([square(1, -1, 2), square(7, 7)], "Ash"),
        ([square(3, -1, 2), []], "Fir"),
        ([square(5, -1, 2)[:2] * 2], "Line"),
        ([square(5, -1, 2)] * 2, "Twice"),
        ([[(9.0, 9.0)]], "Dot"),
        ([[]], "Bare"),
        ([], "Void"),
        (None, "Elm"),
        ([[(-170.0, -80.0), (170.0, -80.0), (0.0, 5.0)]], "Vast"),
    ]
    return [
        county(FIRST_ID + i, rings, name) for i, (rings, name) in enumerate(polygons)
    ]


def _responses() -> list[dict]:
    valid_json = json.dumps({"data": [record("999", 2016)]})
    values = [
        "1,234.5",
        " 1e2\t",
        "+.5",
        "-7.",
        "(D)",
        "",
        None,
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "1_0",
    ]
    bodies = [
        [record("150", year) for year in range(2014, 2025)],
        [record("(D)", 2019), record("180", 2019)],
        [
            record("40", 2020, commodity_desc="SOYBEANS"),
            record("171", 2020),
            record("172", 2020),
        ],
        [record(value, county_name=f"C{i}") for i, value in enumerate(values)],
        [
            None,
            7,
            {},
            record("1", state_name=None),
            record("160", 2017, county_name="ÉLAN D'OR"),
        ],
        *(
            valid_json + " x",
            valid_json + "}",
            valid_json + "," + valid_json,
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
            valid_json[:-1],
        ),
        *(
            " \n\t",
            "null",
            "5",
            '{"data": 5}',
            '{"data": {"year": 2020}}',
            '{"data": []}',
        ),
    ]
    return [
        response(i, body, crop_year=3000 + i) | {"response_id": FIRST_ID + i}
        for i, body in enumerate(bodies)
    ]


def _archive() -> list[dict]:
    default_metrics = dict(
        zip(
            INPUT_SCHEMAS["annual_archive"].names[5:],
            (170.0, 0.5, 2.4, 24.0, 80.0, 430.0, 0.7, 2.6, 30.0),
        )
    )
    overrides = [
        {"row_id": -(2**63), "location_key": "1_2"},
        {
            "row_id": -1,
            "state_name": 'Quote " and \\ and\nbreak',
            "county_name": "畑 😀",
        },
        {"row_id": 2**40, "july_precip": 1.25e-7, "max_ndvi": 0.5015, "max_temp": 0.25},
        {
            "row_id": 2**40 + 1,
            "july_ndvi": -0.0,
            "max_ndvi": -0.0004,
            "county_name": "",
        },
        {"row_id": 2**63 - 1, "max_ndvi": INF, "max_rvi": 0.0, "location_key": " a,b "},
    ]
    return [
        {"location_key": "0.0_0.0", "crop_year": 2020} | default_metrics | override
        for override in overrides
    ]


def _reports() -> list[dict]:
    header = "Year,Yield,Max_NDVI,Max_RVI,Max_Temp"
    csv_texts = [
        f"\ufeff{header},Yield,Location\r\n 2020 ,1e2,.5,5., 7 ,3, a \r\n\r\n20200,1,1,1,1,1,b\n2021,,nan,1d,\t1,9,",
        f"{header}\n2020,1,2,3,4\r",
        f"{header}\n２０２０,1,2,3,4\n+020,1,2,3,4\n0000,1e999,2,3,4\n \n2020,1,2,3,4,5\n",
        f"\n{header}\n2020,1,2,3,4",
        f"{header.lower()}\n2020,1,2,3,4",
        f"{header[5:]}\n1,2,3,4",
        f"\ufeff\ufeff{header}\n2020,1,2,3,4",
        "\ufeff",
    ]
    file_metadata = {"file_name": "report.csv", "saved_at": utc_timestamp("2024-01-01")}
    return [
        file_metadata | {"file_id": FIRST_ID + i, "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def write_with_edge_cases(data_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    optical_ranges = {
        "b4": (-50, 2000),
        "b8": (1000, 6000),
        "cloud_pct": (0, 75),
        "coverage": (-0.1, 1),
    }
    weather_ranges = {
        "temperature_2m": (270, 310),
        "total_precipitation_sum": (-1e-5, 0.004),
    }
    rows_by_table = {
        "sites": _sites(),
        "optical_pixels": _pixels(rng, "O", 1500, optical_ranges),
        "radar_pixels": _pixels(rng, "R", 1500, {"vv": (-15, -5), "vh": (-25, -15)}),
        "weather_cells": _pixels(rng, "W", 1500, weather_ranges),
        "scenes": _scenes(),
        "boundaries": _boundaries(),
        "yield_responses": _responses(),
        "annual_archive": _archive(),
        "report_files": _reports(),
    }
    for name, rows in rows_by_table.items():
        edge_case_table = as_arrow(name, rows)
        source_table = pq.read_table(table_path(data_dir, name)).cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            table_path(output_dir, name),
        )
    return str(output_dir)
