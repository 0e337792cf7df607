import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadcurve.functions.expressions import (
    parse_number,
    period_hour,
    round_half_up,
    utc_day,
    utc_month,
    valid_period,
)

PERIODS = [
    ("2024-07-15T21", True),
    ("2024-02-29T23", True),
    ("2021-06-01T00", True),
    ("2024-02-30T04", False),
    ("2023-02-29T01", False),
    ("2024-03-10T24", False),
    ("2024-7-15T21", False),
    ("2023-11-05 01", False),
    ("2024-01-01T05Z", False),
    ("20240101T05", False),
    ("2024-13-01T00", False),
    ("2024-00-10T00", False),
    ("2024-07-15T21\n", False),
    ("", False),
    (None, False),
]


def test_valid_period_and_hour(spark):
    df = spark.createDataFrame([(p,) for p, _ in PERIODS], "period string")
    rows = df.select("period", valid_period("period").alias("ok"),
                     period_hour("period").alias("h")).collect()
    got = {r.period: (r.ok, r.h) for r in rows}
    for period, ok in PERIODS:
        assert got[period][0] is ok, period
        if not ok:
            assert got[period][1] is None
    assert got["2024-07-15T21"][1].replace(tzinfo=None) == dt.datetime(2024, 7, 15, 21)


def test_hour_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2021-06-01T00",)], "period string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(F.unix_seconds(period_hour("period")).alias("s"),
                      utc_day(period_hour("period")).alias("d"),
                      utc_month(period_hour("period")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.s == int(dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc).timestamp())
    assert r.d == dt.date(2021, 6, 1)
    assert r.m == dt.date(2021, 6, 1)


@pytest.mark.parametrize("text,expected", [
    ("61234", 61234.0), (" 42 ", 42.0), ("\t7\r", 7.0), ("-5", -5.0), ("+3.5", 3.5),
    ("1e3", 1000.0), ("0", 0.0), ("n/a", None), ("", None), ("-", None), ("1,234", None),
    ("12d", None), ("0x10", None), ("Infinity", None), ("nan", None), (None, None),
    ("5\u0085", None), ("5\u2028", None),
])
def test_parse_number(spark, text, expected):
    r = spark.createDataFrame([(text,)], "v string").select(parse_number("v").alias("x")).first()
    assert r.x == expected


def test_parse_nan_is_not_a_number(spark):
    r = spark.createDataFrame([(" NaN ",)], "v string").select(parse_number("v").alias("x")).first()
    assert math.isnan(r.x)


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.03125, 4), (-2.5, 0), (41.666666, 2)], "x double, p int")
    rows = df.select(round_half_up("x", 4).alias("a"), round_half_up("x", 0).alias("b"),
                     round_half_up("x", 2).alias("c")).collect()
    assert rows[0].a == 0.0313
    assert rows[1].b == -3.0
    assert rows[2].c == 41.67
