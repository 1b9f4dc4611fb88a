"""Column helpers: month windows, key checks, reservation ids, rendering, floored counters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import as_date, month_window, period
from ledgerflow.functions.counters import final_value, floored_totals
from ledgerflow.functions.keys import is_valid_key, reservation_id, reservation_id_text
from ledgerflow.functions.text import render_value, type_label

D = dt.datetime


@pytest.mark.parametrize("as_of,months,expected", [
    (dt.date(2025, 11, 15), 12, (D(2024, 11, 1), D(2025, 11, 1))),
    (dt.date(2024, 1, 31), 12, (D(2023, 1, 1), D(2024, 1, 1))),
    (dt.date(2024, 3, 1), 1, (D(2024, 2, 1), D(2024, 3, 1))),
    ("2024-12-31", 13, (D(2023, 11, 1), D(2024, 12, 1))),
])
def test_month_window(as_of, months, expected):
    assert month_window(as_of, months) == expected


def test_period_and_dates():
    assert period("2024-02-01", dt.date(2024, 3, 1)) == (D(2024, 2, 1), D(2024, 3, 1))
    assert as_date(D(2024, 5, 6, 7, 8)) == dt.date(2024, 5, 6)


def test_key_check_and_ids_agree(spark):
    # made-up keys for the test, valid and invalid
    rows = [("12345678901",), ("1234567890",), (None,), ("12345678901\n",), ("١٢٣٤٥٦٧٨٩٠١",)]
    got = [r.v for r in spark.createDataFrame(rows, "k string").select(is_valid_key(F.col("k")).alias("v")).collect()]
    assert got == [True, False, False, False, False]
    df = spark.createDataFrame([(16618, 201), (1, 1)], "p long, s long")
    for salt in (None, "pepper"):
        ids = [r.i for r in df.select(reservation_id(F.col("p"), F.col("s"), salt).alias("i")).collect()]
        assert ids == [reservation_id_text(16618, 201, salt), reservation_id_text(1, 1, salt)]
        assert all(len(i) == 32 and i == i.upper() for i in ids)


def test_render_other_types(spark):
    df = spark.createDataFrame([(1.0e7, dt.date(2024, 1, 2), True, 3)], "d double, dd date, b boolean, i int")
    row = df.select(*[render_value(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("10000000", "2024-01-02", "true", "3")
    assert [type_label(t) for t in (T.StringType(), T.LongType(), T.TimestampNTZType(), T.DateType())] == \
        ["VARCHAR2", "NUMBER", "DATE", "DATE"]


def test_floored_totals_per_group(spark):
    events = spark.createDataFrame([(1, 1, -1), (1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 2, -1), (2, 3, -1)],
                                   "g long, s long, d int")
    starts = {1: 0, 2: 5}
    got = {r.g: r.v for r in floored_totals(events, "g", "s", "d", block=2).select(
        "g", final_value(F.when(F.col("g") == 1, 0).otherwise(5), F.col("total"), F.col("lowest")).alias("v")).collect()}
    expected = {}
    for g, start in starts.items():
        x = start
        for _, d in sorted((s, d) for gg, s, d in [(1, 1, -1), (1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 2, -1), (2, 3, -1)] if gg == g):
            x = max(x + d, 0)
        expected[g] = x
    assert got == expected
