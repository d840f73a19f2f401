"""A hand-made 26-line invoice table covering the cleaning and reporting edge cases.

All rows are made up for the tests.  ``UK`` stands for United Kingdom.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tillbook.schema import RAW_SCHEMA

UK = "United Kingdom"


def _t(s: str) -> datetime:
    return datetime.strptime(s, "%Y-%m-%d %H:%M")


def _d(v):
    return None if v is None else Decimal(str(v))


# (invoice, stockcode, description, quantity, invoicedate, price, customerid, country)
GOLDEN_ROWS = [
    ("1001", "A1", "RED T-LIGHT", 10, "2020-11-05 10:00", 2.5, 1, UK),
    ("1001", "A1", "RED T-LIGHT", 10, "2020-11-05 10:00", 2.5, 1, UK),
    ("1001", "A1", " red t-light ", 10, "2020-11-05 10:00", 2.5, 1, UK),
    ("1002", "B2", "BLUE MUG", 4, "2020-11-20 23:00", 5, 2, "EIRE"),
    ("1003", "C3", None, 1, "2020-11-25 09:00", 7, 3, "France"),
    ("1004", "C3", "", 2, "2020-12-02 12:00", 7, 1, UK),
    ("1005", "C3", "  ", 3, "2020-12-10 12:00", 7, 4, "France"),
    ("C1006", "B2", "BLUE MUG", -6, "2020-12-15 12:00", 5, 2, "EIRE"),
    ("1007", "A1", "RED T-LIGHT", -2, "2020-12-16 12:00", 2.5, 1, UK),
    ("C1008", "A1", "RED T-LIGHT", 1, "2020-12-17 12:00", 2.5, 1, UK),
    ("C1009", "Z9", "OLD LAMP", -1, "2020-12-18 12:00", 9, 7, "Spain"),
    ("1010", "A1", "RED T-LIGHT", 8, "2021-02-01 08:00", 2.5, 1, UK),
    ("1011", "A1", "RED T-LIGHT", 4, "2021-02-03 08:00", 2.5, 2, "France"),
    ("1012", "A1", "RED T-LIGHT", 40, "2021-02-04 08:00", 2.5, None, UK),
    ("1012", "A1", "RED T-LIGHT", 40, "2021-02-04 08:00", 2.5, None, UK),
    ("1013", "m", "MANUAL WHISK", 5, "2021-02-10 23:00", 0.001, 5, UK),
    ("1014", "B2", "BLUE MUG", 1, "2022-02-04 23:00", 5, 6, "FRANCE"),
    ("1015", "A1", "RED T-LIGHT", 12, "2022-02-05 10:00", 2.5, 1, UK),
    ("1016", "M", "FEE", 1, "2022-03-01 10:00", 3, 1, UK),
    ("1016", "POST", " POSTAGE", 1, "2022-03-01 10:00", 3, 1, UK),
    ("1016", "D", "Discount", 1, "2022-03-01 10:00", 3, 1, UK),
    ("1016", "A1", "RED T-LIGHT", 1, "2022-03-01 10:00", 0, 1, UK),
    ("1016", "A1", "RED T-LIGHT", 1, "2022-03-01 10:00", -1, 1, UK),
    ("1016", "A1", "RED T-LIGHT", 0, "2022-03-01 10:00", 2.5, 1, UK),
    ("1016", "A1", "RED T-LIGHT", 1, "2022-03-01 10:00", None, 1, UK),
    ("1016", "A1", "RED T-LIGHT", None, "2022-03-01 10:00", 2.5, 1, UK),
]


def golden_raw(spark):
    rows = [(i, s, d, q, _t(t), _d(p), c, co) for (i, s, d, q, t, p, c, co) in GOLDEN_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_from(spark, rows):
    """A raw line table from tuples in the eight-column order (times as 'YYYY-MM-DD HH:MM')."""
    typed = [
        (i, s, d, q, None if t is None else _t(t), _d(p), c, co) for (i, s, d, q, t, p, c, co) in rows
    ]
    return spark.createDataFrame(typed, RAW_SCHEMA)
