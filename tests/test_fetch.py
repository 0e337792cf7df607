"""Fetch audits on a small made-up request log."""

import datetime as dt

from loadcurve.operators import fetch
from loadcurve.plans import reports

SCHEMA = ("request_id bigint, run_id string, respondent string, page_offset bigint, "
          "page_length bigint, attempt int, requested_at timestamp, http_status int, "
          "api_total string, data array<struct<period:string, respondent:string, "
          "`respondent-name`:string, type:string, `type-name`:string, value:string, "
          "`value-units`:string>>")

T = dt.datetime(2026, 6, 15, 1, 0, tzinfo=dt.timezone.utc)


def rec(period):
    return (period, "R", "Region", "D", "Demand", "1", "megawatthours")


def log(spark):
    rows = [
        (1, "f1", "A", 0, 5, 1, T, 429, None, None),
        (2, "f1", "A", 0, 5, 2, T + dt.timedelta(seconds=5), 503, None, None),
        (3, "f1", "A", 0, 5, 3, T + dt.timedelta(seconds=15), 200, "12",
         [rec(f"2025-01-01T0{i}") for i in range(5)]),
        (4, "f1", "A", 5, 5, 1, T + dt.timedelta(seconds=16), 200, "12",
         [rec(f"2025-01-01T0{i}") for i in range(5, 9)]),
        (5, "f1", "A", 10, 5, 1, T + dt.timedelta(seconds=17), 200, "12",
         [rec("2025-01-01T10"), rec("2025-01-01T11")]),
        (6, "f1", "B", 0, 5, 1, T, 403, None, None),
        (7, "f1", "C", 0, 5, 1, T, 200, "0", []),
    ] + [(10 + a, "f1", "D", 0, 5, a, T + dt.timedelta(seconds=a), 500, None, None)
         for a in range(1, 6)]
    return spark.createDataFrame(rows, SCHEMA)


def test_fetch_manifest(spark):
    got = {r.region: r for r in fetch.fetch_manifest(log(spark)).collect()}
    a = got["A"]
    assert (a.rows, a.api_total, a.pages, a.first_period, a.last_period, a.complete) == (
        11, 12, 3, "2025-01-01T00", "2025-01-01T11", False)
    assert (got["B"].rows, got["B"].pages, got["B"].api_total, got["B"].complete) == (0, 0, None, False)
    assert (got["C"].rows, got["C"].api_total, got["C"].first_period) == (0, 0, None)


def test_failures_short_pages_and_retries(spark):
    failures = {r.region: r for r in fetch.fetch_failures(log(spark)).collect()}
    assert set(failures) == {"B", "D"}
    assert (failures["B"].retryable, failures["B"].last_status) == (False, 403)
    assert (failures["D"].attempts, failures["D"].retryable) == (5, True)
    short = fetch.short_fetch_pages(log(spark)).collect()
    assert [(r.page_offset, r.records, r.rows_lost) for r in short] == [(5, 4, 1)]
    summary = {(r.region, r.http_status): r.attempts
               for r in fetch.fetch_retry_summary(log(spark)).collect()}
    assert summary[("A", 200)] == 3 and summary[("D", 500)] == 5


def test_page_without_data_has_no_records_in_any_mode(spark):
    rows = [(1, "f1", "A", 0, 5, 1, T, 200, "1", [rec("2025-01-01T00")]), (2, "f1", "A", 5, 5, 1, T, 200, "1", None)]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            manifest = fetch.fetch_manifest(spark.createDataFrame(rows, SCHEMA)).first()
            assert (manifest.rows, manifest.pages, manifest.complete) == (1, 1, True)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_names_survive_landing_and_loading(spark, workdir):
    names = ["run 1", "50% +É", "a%20b", "x=1&y"]
    rows = [(i, name, f"R {name}", 0, 5, 1, T, 200, "1", [rec("2025-01-01T00")]) for i, name in enumerate(names)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/fetch_pages.parquet")
    expected = {(name, f"R {name}") for name in names}
    landed = reports.land_fetched_pages(spark, workdir).collect()
    assert {(r.run_id, r.region) for r in landed} == expected and {r.line_no for r in landed} == {1}
    outcome = reports.fetch_to_bronze(spark, workdir).collect()
    assert {(r.run_id, r.region) for r in outcome if r.matches and r.rows_bronze == 1} == expected
