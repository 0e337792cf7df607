"""The paged source against an in-process fake API (made up for the test)."""

import http.client
import os
import sys
import urllib.request

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from loadcurve.operators import fetch
from loadcurve.session import materialize
from loadcurve.sources import landing, paged_api

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECRET = "made-up-test-key"


class FakeApi:
    """Serves ``total`` records in pages; ``failures`` maps an offset to the
    statuses returned before it succeeds; ``short`` maps an offset to the
    number of records that page loses."""

    def __init__(self, total, failures=None, short=None, total_text=False):
        self.total = total
        self.failures = failures or {}
        self.short = short or {}
        self.total_text = total_text
        self.reset()

    def reset(self):
        self.seen = {}

    def __call__(self, url, params, timeout):
        offset, length = int(params["offset"]), int(params["length"])
        n = self.seen.get(offset, 0)
        self.seen[offset] = n + 1
        pending = self.failures.get(offset, [])
        if n < len(pending):
            return pending[n], None
        end = min(offset + length, self.total) - self.short.get(offset, 0)
        data = [{"period": f"2025-01-01T{i % 24:02d}", "respondent": params["facets[respondent][]"],
                 "respondent-name": "Region", "type": "D", "type-name": "Demand",
                 "value": i, "value-units": "megawatthours"} for i in range(offset, max(end, offset))]
        total = str(self.total) if self.total_text else self.total
        return 200, {"response": {"total": total, "data": data}}


def run(api, **kw):
    waits = []
    rows = list(paged_api.fetch_region("R1", run_id="f1", url="https://api.invalid/x", series="D",
                                       start="2025-01-01T00", page_size=5, transport=api,
                                       sleep=waits.append, pause=0, api_key=SECRET, **kw))
    return rows, [w for w in waits if w]


def records(rows):
    return sum(len(r[9] or []) for r in rows if r[7] == 200)


def test_pages_until_total():
    rows, waits = run(FakeApi(12, total_text=True))
    assert [r[3] for r in rows] == [0, 5, 10] and records(rows) == 12 and waits == []
    rows, _ = run(FakeApi(10))
    assert [r[3] for r in rows] == [0, 5]
    rows, _ = run(FakeApi(0))
    assert records(rows) == 0 and len(rows) == 1


def test_retries_and_backoff():
    rows, waits = run(FakeApi(5, failures={0: [429, 503]}))
    assert [r[7] for r in rows] == [429, 503, 200] and waits == [5.0, 10.0]
    assert records(rows) == 5
    rows, waits = run(FakeApi(5, failures={0: [500, 502, 503, 504, 599]}))
    assert [r[7] for r in rows] == [500, 502, 503, 504, 599] and waits == [5.0, 10.0, 20.0, 40.0]


def test_forbidden_fails_at_once_without_the_key():
    rows, waits = run(FakeApi(5, failures={0: [403]}))
    assert [r[7] for r in rows] == [403] and waits == []
    assert SECRET not in repr(rows)


def test_sample_mode_and_short_page(spark):
    rows, _ = run(FakeApi(12), max_pages=1)
    assert records(rows) == 5
    rows, _ = run(FakeApi(12, short={5: 1}))
    assert records(rows) == 11
    log = spark.createDataFrame(rows, paged_api.LOG_SCHEMA)
    manifest = fetch.fetch_manifest(log).first()
    assert (manifest.rows, manifest.api_total, manifest.complete) == (11, 12, False)
    assert [r.rows_lost for r in fetch.short_fetch_pages(log).collect()] == [1]


def test_data_source_fetches_regions_in_parallel(spark):
    source = paged_api.paged_api_source(transport=FakeApi(7, failures={5: [429]}),
                                        sleep=lambda s: None)
    log = paged_api.fetch(spark, ["R1", "R2", "R3"], url="https://api.invalid/x", run_id="f1",
                          source=source, start="2025-01-01T00", page_size=5, pause=0)
    assert log.where(F.col("http_status") == 200).count() == 6
    lines = paged_api.landed_lines(log, "file:/landing")
    per_file = {r.path.rsplit("/", 1)[-1]: (r.n, r.last) for r in
                lines.groupBy("path").agg(F.count("*").alias("n"),
                                          F.max("line_no").alias("last")).collect()}
    assert per_file == {f"region_demand_R{i}.json": (7, 7) for i in (1, 2, 3)}
    first = lines.where(F.col("line_no") == 1).first().line
    assert '"value":"0"' in first and '"respondent-name":"Region"' in first


def test_total_is_read_again_on_each_page():
    api = FakeApi(10)

    def growing(url, params, timeout):
        api.total = 10 if params["offset"] == 0 else 14
        return api(url, params, timeout)

    assert records(run(growing)[0]) == 14


def test_fetched_regions_land_load_and_reconcile(spark, workdir):
    fails = FakeApi(7, failures={5: [403]})
    api = FakeApi(7)

    def both(url, params, timeout):
        return (fails if params["facets[respondent][]"] == "R3" else api)(url, params, timeout)

    source = paged_api.paged_api_source(transport=both, sleep=lambda s: None)
    log = materialize(paged_api.fetch(spark, ["R1", "R2", "R3"], url="https://api.invalid/x", run_id="f1",
                                      source=source, start="2025-01-01T00", page_size=5, pause=0))
    paged_api.land_records(log, workdir)
    paged_api.land_records(log, workdir)
    assert sorted(name for name in os.listdir(os.path.join(workdir, "f1")) if name[0] != ".") == [
        "manifest.json", "region_demand_R1.json", "region_demand_R2.json"]
    lines = landing.read_landing_folder(spark, workdir)
    assert [r.line_no for r in lines.where("path LIKE '%R1.json'").orderBy("line_no").collect()] == list(range(1, 8))
    rows = landing.bronze_from_lines(lines, "2025-01-02")
    got = {r.region: tuple(r)[2:] for r in fetch.fetch_outcome(log, rows).collect()}
    assert got == {"R1": (True, 7, 7, 7, True), "R2": (True, 7, 7, 7, True), "R3": (False, 5, 0, 7, False)}
    manifests = spark.read.json(os.path.join(workdir, "f1", "manifest.json"))
    assert {(r.region, r.matches) for r in fetch.reconcile_manifest(lines, manifests).collect()} == {
        ("R1", True), ("R2", True)}


def test_pages_of_one_region_are_shared_out(spark):
    alone = [row[:6] + row[7:9] for row in run(FakeApi(58, failures={20: [429, 500]}))[0]]
    source = paged_api.paged_api_source(transport=FakeApi(58, failures={20: [429, 500]}), sleep=lambda s: None)
    log = paged_api.fetch(spark, ["R1"], url="https://api.invalid/x", run_id="f1", source=source, tasks=4,
                          start="2025-01-01T00", page_size=5, pause=0)
    assert sorted(tuple(r)[:6] + tuple(r)[7:9] for r in log.collect()) == sorted(
        (*row[:7], None if row[7] is None else str(row[7])) for row in alone)
    assert fetch.fetch_manifest(log).first().complete
    groups = paged_api.dealt(paged_api.remaining_pages({"R1": 58}, 5), 4)
    assert groups == [[("R1", 5, 20)], [("R1", 20, 35)], [("R1", 35, 50)], [("R1", 50, None)]]


def test_ranges_of_short_long_and_uncounted_regions():
    assert paged_api.remaining_pages({"A": 5, "B": 0, "C": None, "D": 11}, 5) == [
        ("C", 5, None), ("D", 5, 10), ("D", 10, None)]
    assert paged_api.remaining_pages({"C": None, "D": 11}, 5, max_pages=1) == []
    assert paged_api.remaining_pages({"C": None, "D": 11}, 5, max_pages=2) == [("C", 5, 10), ("D", 5, 10)]


def test_tasks_share_one_request_limit():
    waits = []
    options = {"ranges": '[["A", 0, 5], ["B", 0, 5], ["C", 0, 5], ["D", 0, 5]]', "tasks": "2", "pause": "0.5", "page_size": "5",
               "start": "2025-01-01T00"}
    reader = paged_api.PagedApiReader(options, FakeApi(5), waits.append, None)
    for partition in reader.partitions():
        list(reader.read(partition))
    assert waits == [1.0, 1.0]


@pytest.mark.parametrize("error", [http.client.IncompleteRead(b"{"), ConnectionResetError(), TimeoutError()])
def test_reply_that_breaks_off_counts_as_no_response(monkeypatch, error):
    class Reply:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def read(self):
            raise error

    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: Reply())
    assert paged_api.http_transport("https://api.invalid/x", {}, 1) == (paged_api.NO_RESPONSE, None)
