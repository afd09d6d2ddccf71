"""A small hand-made hotel with the awkward rows the reports must handle.

All rows are made up for the tests.  Dates are in 2024 unless noted.
"""

import datetime as dt
from decimal import Decimal

from staysight.schema import SCHEMAS
from staysight.sources.tables import Tables

T0 = dt.datetime(2023, 12, 1)


def ts(m, d, h=0, mi=0, s=0, y=2024):
    return dt.datetime(y, m, d, h, mi, s)


def fixture_tables(spark) -> Tables:
    rows = {
        "room_type": [(1, "Standard"), (2, "Deluxe"), (3, "Deluxe"), (4, "Suite")],
        "room": [(101, 1, "ready", "101"), (102, 2, "ready", "102"), (103, 3, "ready", "103"),
                 (104, 4, "maintenance", "104"), (105, None, "ready", "105"), (106, 1, "Ready", "106")],
        "venue": [(201, "Hall", "ready", 100), (202, "Garden", "maintenance", None)],
        "guest_details": [(g, "Made", "Up", None, T0) for g in (1, 2, 3, 4, 5)],
        "venue_reservation": [
            (1, 201, 1, ts(2, 14, 9), None, "confirmed", T0),
            (2, 201, 4, ts(2, 20, 9), None, "confirmed", T0),
            (3, 202, 5, ts(2, 15, 9), None, "confirmed", T0),
            (4, 201, 2, ts(1, 15, 9), None, "confirmed", T0),
        ],
        "receipt": [
            (1, ts(1, 2, 10), Decimal("500.00"), "cash"), (2, ts(1, 20, 10), Decimal("1000.00"), "card"),
            (3, ts(2, 1), Decimal("1200.50"), "card"), (4, ts(2, 12, 10), Decimal("300.00"), "cash"),
            (5, ts(2, 12, 15), Decimal("-100.00"), "cash"), (6, ts(2, 13, 10), None, None),
            (7, ts(2, 29, 23, 59, 59), Decimal("99.99"), "card"), (8, ts(3, 1), Decimal("700.00"), "card"),
            (9, None, Decimal("5.00"), "cash"),
        ],
        "room_reservation": [
            (1, 101, 1, ts(1, 30, 14), ts(2, 2, 11), "confirmed", T0),
            (2, 101, 1, ts(2, 10, 14), ts(2, 12, 11), "confirmed", T0),
            (3, 101, 2, ts(2, 11, 14), ts(2, 11, 18), "cancelled", T0),
            (4, 102, 3, ts(2, 29, 23, 59, 59), ts(3, 3, 11), "confirmed", T0),
            (5, 103, 99, ts(2, 5, 14), None, "pending", T0),
            (6, 104, 4, ts(2, 6, 14), ts(2, 8, 11), "confirmed", T0),
            (7, 105, None, ts(2, 13, 14), ts(2, 9, 11), "confirmed", T0),
            (8, 102, 5, ts(1, 1), ts(1, 2, 11), "confirmed", T0),
            (9, 999, 5, ts(2, 7, 14), ts(2, 8, 11), "confirmed", T0),
            # an older version of reservation 8 inside February, superseded by the row above
            (8, 102, 5, ts(2, 3), ts(2, 4, 11), "confirmed", dt.datetime(2023, 11, 1)),
            # an exact repeat of reservation 2
            (2, 101, 1, ts(2, 10, 14), ts(2, 12, 11), "confirmed", T0),
            # reservation 10 was moved out of February by its later version
            (10, 102, 2, ts(2, 20, 14), ts(2, 21, 11), "confirmed", T0),
            (10, 102, 2, ts(4, 20, 14), ts(4, 21, 11), "confirmed", dt.datetime(2023, 12, 5)),
        ],
        "report_request": [],
    }
    frames = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    return Tables(spark, frames=frames)
