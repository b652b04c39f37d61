"""Small trip rows made up for the tests, covering each edge of the refine rules."""

from __future__ import annotations

import datetime as dt

from triplake.schemas import RAW_TRIP_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


# case, pickup, dropoff, passengers, distance, total, tip,
# kept, minutes, cost per mile, tip %
GOLDEN = [
    ("ordinary", "2024-01-15 08:00:00", "2024-01-15 08:12:30", 1, 2.5, 20.0, 3.0, True, 12.5, 8.0, 15.0),
    ("year boundary", "2023-12-31 23:55:00", "2024-01-01 00:05:20", 2, 3.0, 10.0, 0.0, True, 10.33, 3.33, 0.0),
    ("leap day, null tip", "2024-02-29 23:50:00", "2024-03-01 00:10:00", 1, 4.0, 30.0, None, True, 20.0, 7.5, None),
    ("reversed", "2024-05-01 10:10:00", "2024-05-01 10:00:00", 1, 1.0, 8.0, -2.0, True, -10.0, 8.0, -25.0),
    ("sub-second", "2024-05-01 10:00:00.9", "2024-05-01 10:00:01.1", 1, 1.0, 3.0, 1.0, True, 0.02, 3.0, 33.33),
    ("exact tie", "2024-05-01 10:00:00", "2024-05-01 10:00:00", 1, 8.0, 1.0, 0.0, True, 0.0, 0.13, 0.0),
    ("inexact tie", "2024-05-01 10:00:00", "2024-05-01 10:01:00", 1, 2.0, 2.01, 0.0, True, 1.0, 1.01, 0.0),
    ("clock change", "2024-03-10 01:50:00", "2024-03-10 03:10:00", 1, 5.0, 25.0, 5.0, True, 80.0, 5.0, 20.0),
    ("null pickup", None, "2024-05-01 10:05:00", 1, 2.0, 10.0, 1.0, True, None, 5.0, 10.0),
    ("zero distance", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 1, 0.0, 10.0, 1.0, False, 5.0, 0.0, 10.0),
    ("null distance", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 1, None, 10.0, 1.0, False, 5.0, 0.0, 10.0),
    ("refund", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 1, 2.0, -10.0, 1.0, False, 5.0, -5.0, 0.0),
    ("zero total", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 1, 2.0, 0.0, 1.0, False, 5.0, 0.0, 0.0),
    ("null total", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 1, 2.0, None, 1.0, False, 5.0, None, 0.0),
    ("zero passengers", "2024-05-01 10:00:00", "2024-05-01 10:05:00", 0, 2.0, 10.0, 1.0, False, 5.0, 5.0, 10.0),
    ("null passengers", "2024-05-01 10:00:00", "2024-05-01 10:05:00", None, 2.0, 10.0, 1.0, False, 5.0, 5.0, 10.0),
]


def raw_row(i: int, pickup, dropoff, passengers, distance, total, tip, vendor: int = 2) -> tuple:
    return (
        vendor, ts(pickup), ts(dropoff), "N", 1, 100 + i, 200 + i, passengers, distance,
        12.0, 0.5, 0.5, tip, 0.0, None, 1.0, total, 1, 1, 2.75,
    )


def golden_trips(spark):
    """The golden cases as raw trips; PULocationID = 100 + case index identifies a case."""
    rows = [raw_row(i, *g[1:7]) for i, g in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
