"""The trained forecast, and peaks by local time."""

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import local_time, trained_forecast
from loadcurve.plans import reports

HOUR = dt.timedelta(hours=1)


def mean_error(rows, column):
    return sum(abs(r[column] - r.actual_mw) / r.actual_mw for r in rows) / len(rows)


@pytest.fixture(scope="module")
def days(spark, data_root):
    return reports.eligible_days(spark, str(data_root / "odd")).cache()


def test_trained_forecast_does_not_look_ahead(days):
    newest = days.agg(F.max("day_utc")).first()[0]
    changed = newest - dt.timedelta(days=40)
    load = F.when(F.col("day_utc") == changed, 2 * F.col("avg_load_mw")).otherwise(F.col("avg_load_mw"))
    before, after = ({(r.region_code, r.region_name, r.day_utc): r.prediction_mw for r in trained_forecast.trained_forecast(rows).collect()}
                     for rows in (days, days.withColumn("avg_load_mw", load)))
    assert all(abs(after[key] - value) < 1e-9 * value for key, value in before.items() if key[2] <= changed)
    assert any(abs(after[key] - value) > 1 for key, value in before.items() if key[2] > changed)


def test_short_histories_are_forecast_too(spark):
    day = dt.date(2026, 1, 1)
    rows = [(code, "n", day + dt.timedelta(i), 100.0 + i % 7, 0.0, 24) for code in "AB" for i in range(30)]
    table = spark.createDataFrame(rows, "region_code string, region_name string, day_utc date, avg_load_mw double, "
                                        "peak_load_mw double, hours_ok long")
    assert trained_forecast.trained_forecast(table).count() == 2 * 23
    assert trained_forecast.trained_forecast(table.limit(0)).count() == 0


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_local_peaks_through_both_clock_changes(spark, session_zone):
    rng, zones = random.Random(5), {"A": "America/New_York", "B": "America/Los_Angeles", "C": "Asia/Kolkata"}
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(code, start + i * HOUR, float(rng.randint(1, 12))) for code in "ABCD" for i in range(9000) if rng.random() < 0.93]
    local = defaultdict(list)
    for code, time, load in rows:
        if code in zones:
            clock = time.astimezone(ZoneInfo(zones[code]))
            local[code, clock.date()].append((-load, time, clock.hour))
    peaks = defaultdict(list)
    for (code, day), found in local.items():
        if len(found) >= 20:
            load, _, hour = min(found)
            peaks[code, day.year, hour].append(-load)
    before = spark.conf.get("spark.sql.session.timeZone")
    usable = spark.createDataFrame([(c, int(t.timestamp()), x) for c, t, x in rows], "region_code string, s long, demand_mwh double")
    usable = usable.withColumn("hour_utc", F.timestamp_seconds("s"))
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        table = spark.createDataFrame(list(zones.items()), "region_code string, time_zone string")
        got = {(r.region_code, r.year, r.peak_hour): r for r in local_time.local_peak_hours(usable, table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {key: (r.days, round(r.avg_peak_mw, 9)) for key, r in got.items()} == {
        key: (len(loads), round(sum(loads) / len(loads), 9)) for key, loads in peaks.items()}
    assert abs(sum(r.share_pct for key, r in got.items() if key[:2] == ("A", 2023)) - 100) < 1e-9
