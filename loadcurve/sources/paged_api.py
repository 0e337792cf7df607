"""Paged web API source: hourly records per region, one request log row per attempt.

The source is a Spark Python data source (``spark.read.format("paged_api")``).
:func:`fetch` first asks for the first page of every region, which says how
many records there are, and then shares out all other pages evenly, so a long
region is read by several tasks.  A region's last pages are read on until the
total that the API last reported is reached or a page comes back empty, as
records may be published meanwhile.  A request that
fails with a rate limit (429), a server error (500, 502, 503, 504) or no
whole response (recorded as 599) is retried up to five attempts, waiting 5,
10, 20 and 40 seconds; any other failure, such as 403, ends that range of pages.
All tasks of a fetch share one limit: each waits the pause between requests as
many times over as there are tasks.  The API key is read from an environment
variable on the executor and never appears in an error or a row.

Every attempt becomes one row of the request log, in the shape the fetch
audits read: run, region, page offset and length, attempt, time, HTTP status,
reported total and the page's records.  :func:`land_records` writes the
records of the pages a run kept as JSON Lines.

The transport is pluggable: a function ``(url, params, timeout) -> (status,
body)``; the default speaks HTTP.  Bind a transport, a clock and a sleep with
:func:`paged_api_source` and register the returned class.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import json
import os
import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from loadcurve.functions.jsonline import RECORD_KEYS
from loadcurve.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRYABLE = (429, 500, 502, 503, 504)
NO_RESPONSE = 599
MAX_ATTEMPTS = 5
RETRY_WAITS = (5.0, 10.0, 20.0, 40.0)
PAGE_SIZE = 5000
PAUSE_SECONDS = 0.3
TIMEOUT_SECONDS = 90.0
TASKS = 8
API_KEY_ENV = "GRID_API_KEY"

RECORD_TYPE = ", ".join(f"`{k}`: string" for k in RECORD_KEYS)
LOG_SCHEMA = ("request_id bigint, run_id string, respondent string, page_offset bigint, "
              "page_length bigint, attempt int, requested_at timestamp, http_status int, "
              f"api_total string, data array<struct<{RECORD_TYPE}>>")

Transport = Callable[[str, dict, float], tuple[int, dict | None]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, dict | None]:
    """GET ``url`` with ``params``; (status, decoded JSON body or None).

    A network error, a timeout or a reply that breaks off is reported as
    status 599.  Errors never carry the URL, which holds the API key.
    """
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request

    query = urllib.parse.urlencode(params, doseq=True)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
            return response.status, json.load(response)
    except urllib.error.HTTPError as error:
        return error.code, None
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, OSError, ValueError):
        return NO_RESPONSE, None


def default_start(years: int, today: dt.date | None = None) -> str:
    """First hour of the 1st of this month, ``years`` years ago."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return f"{today.year - years:04d}-{today.month:02d}-01T00"


def request_params(region: str, series: str, start: str, offset: int, length: int,
                   api_key: str | None) -> dict:
    params = {
        "frequency": "hourly",
        "data[0]": "value",
        "facets[respondent][]": region,
        "facets[type][]": series,
        "start": start,
        "sort[0][column]": "period",
        "sort[0][direction]": "asc",
        "offset": offset,
        "length": length,
    }
    if api_key:
        params["api_key"] = api_key
    return params


def _request_id(run_id: str, region: str, offset: int, attempt: int) -> int:
    digest = hashlib.blake2b(f"{run_id}|{region}|{offset}|{attempt}".encode(), digest_size=8)
    return int.from_bytes(digest.digest(), "big") >> 1


def _as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def _records(data) -> list[tuple]:
    return [tuple(_as_text(item.get(k)) if isinstance(item, dict) else None for k in RECORD_KEYS)
            for item in data]


def fetch_region(region: str, *, run_id: str, url: str, series: str, start: str,
                 page_size: int = PAGE_SIZE, max_pages: int | None = None,
                 offset: int = 0, end: int | None = None, transport: Transport = http_transport, sleep: Callable[[float], None] = time.sleep,
                 clock: Callable[[], dt.datetime] | None = None,
                 api_key: str | None = None, pause: float = PAUSE_SECONDS,
                 timeout: float = TIMEOUT_SECONDS) -> Iterator[tuple]:
    """Fetch one region page by page; yield one request-log row per attempt.

    Only pages from ``offset`` to before ``end`` are asked for, where given.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    pages, total = 0, None
    while (max_pages is None or pages < max_pages) and (end is None or offset < end):
        params = request_params(region, series, start, offset, page_size, api_key)
        data = None
        for attempt in range(1, MAX_ATTEMPTS + 1):
            status, body = transport(url, params, timeout)
            at = clock()
            rid = _request_id(run_id, region, offset, attempt)
            if status == 200:
                response = (body or {}).get("response") or {}
                data = response.get("data") or []
                reported = response.get("total")
                yield (rid, run_id, region, offset, page_size, attempt, at, status,
                       None if reported is None else str(reported), _records(data))
                # Read again on every page, as records may be published meanwhile.
                with contextlib.suppress(ValueError):
                    total = int(str(reported))
                break
            yield (rid, run_id, region, offset, page_size, attempt, at, status, None, None)
            if status not in RETRYABLE and status != NO_RESPONSE:
                return
            if attempt == MAX_ATTEMPTS:
                return
            sleep(RETRY_WAITS[attempt - 1])
        pages += 1
        offset += page_size
        if not data or (total is not None and offset >= total):
            return
        if end is None or offset < end:
            sleep(pause)


# Pages of a region from one offset to before another, or to the end of the data.
PageRange = tuple[str, int, int | None]


def remaining_pages(totals: dict[str, int | None], page_size: int, max_pages: int | None = None) -> list[PageRange]:
    """One range for each page after the first of every region, given the records it has.

    A region's last range stays open, for records published meanwhile.  A
    region whose total is not known has one open range.
    """
    pages = []
    for region, total in sorted(totals.items()):
        end = None if max_pages is None else max_pages * page_size
        last = page_size if total is None else max(total, 1)
        if end is not None:
            last = min(last, end)
        own = [(region, offset, offset + page_size) for offset in range(page_size, last, page_size)]
        if total is None and (end is None or end > page_size):
            own = [(region, page_size, end)]
        elif own and (end is None or last < end):
            own[-1] = (*own[-1][:2], end)
        pages += own
    return pages


def dealt(ranges: list[PageRange], tasks: int) -> list[list[PageRange]]:
    """Ranges in at most ``tasks`` groups of nearly equal number, those that follow each other joined."""
    size = -(-len(ranges) // tasks) or 1
    groups = []
    for first in range(0, len(ranges), size):
        group: list[PageRange] = []
        for region, start, end in ranges[first:first + size]:
            if group and group[-1][0] == region and group[-1][2] == start:
                start = group.pop()[1]
            group.append((region, start, end))
        groups.append(group)
    return groups


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")`` with options ``url``, ``ranges`` (a
    JSON list of region, first offset and end offset or null), ``tasks``,
    ``start``, ``series`` (default D), ``run_id``, ``page_size``, ``pause``,
    ``timeout`` and ``api_key_env``."""

    transport: Transport = staticmethod(http_transport)
    sleep: Callable[[float], None] = staticmethod(time.sleep)
    clock: Callable[[], dt.datetime] | None = None

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return LOG_SCHEMA

    def reader(self, schema):
        cls = type(self)
        return PagedApiReader(dict(self.options), cls.transport, cls.sleep, cls.clock)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport, sleep, clock):
        self.options = options
        self.transport = transport
        self.sleep = sleep
        self.clock = clock

    def partitions(self):
        ranges = [tuple(item) for item in json.loads(self.options.get("ranges", "[]"))]
        groups = dealt(ranges, int(self.options.get("tasks", TASKS)))
        # All tasks may run at once, so each takes its share of the requests that one alone could make.
        pause = float(self.options.get("pause", PAUSE_SECONDS)) * len(groups)
        return [InputPartition((group, pause)) for group in groups]

    def read(self, partition):
        o = self.options
        reset = getattr(self.transport, "reset", None)
        if reset is not None:
            reset()
        ranges, pause = partition.value
        for number, (region, offset, end) in enumerate(ranges):
            if number:
                self.sleep(pause)
            yield from fetch_region(
                region, offset=offset, end=end,
                run_id=o.get("run_id", "fetch"),
                url=o.get("url", ""),
                series=o.get("series", "D"),
                start=o.get("start") or default_start(int(o.get("years", 5))),
                page_size=int(o.get("page_size", PAGE_SIZE)),
                transport=self.transport, sleep=self.sleep, clock=self.clock,
                api_key=os.environ.get(o.get("api_key_env", API_KEY_ENV)),
                pause=pause,
                timeout=float(o.get("timeout", TIMEOUT_SECONDS)))


def paged_api_source(transport: Transport | None = None,
                     sleep: Callable[[float], None] | None = None,
                     clock: Callable[[], dt.datetime] | None = None) -> type[DataSource]:
    """A data source class bound to a transport, sleep and clock."""
    attrs = {}
    if transport is not None:
        attrs["transport"] = staticmethod(transport)
    if sleep is not None:
        attrs["sleep"] = staticmethod(sleep)
    if clock is not None:
        attrs["clock"] = staticmethod(clock)
    return type("BoundPagedApiDataSource", (PagedApiDataSource,), attrs)


def fetch(spark, regions: list[str], *, url: str, run_id: str, tasks: int = TASKS, page_size: int = PAGE_SIZE,
          max_pages: int | None = None, source: type[DataSource] | None = None, **options) -> DataFrame:
    """Run a fetch and return its request log, one row per attempt.

    At most ``tasks`` tasks ask for pages at once.  The log is checkpointed,
    so reading it again asks for nothing again.  With ``max_pages``, only so
    many pages of each region are fetched.
    """
    from loadcurve.operators.fetch import integer_text

    spark.dataSource.register(source or PagedApiDataSource)

    def read(ranges: list[PageRange]) -> DataFrame:
        reader = spark.read.format("paged_api")
        for key, value in {**options, "url": url, "run_id": run_id, "tasks": tasks, "page_size": page_size,
                           "ranges": json.dumps(ranges)}.items():
            if value is not None:
                reader = reader.option(key, str(value))
        return materialize(reader.load())

    first = read([(region, 0, page_size) for region in regions])
    # One row for each region asked for.
    found = (first.where((F.col("http_status") == 200) & (F.array_size("data") > 0))
             .select("respondent", integer_text(F.col("api_total")).alias("total")).collect())
    rest = remaining_pages({row.respondent: row.total for row in found}, page_size, max_pages)
    return first.unionByName(read(rest)) if rest else first


def kept_lines(log: DataFrame) -> DataFrame:
    """The records a run kept, as ``(run_id, respondent, line_no, line)``.

    Records keep every key, NULL values included, in page order.  Line
    numbers are the page's starting line (a running sum over the region's
    page sizes, one row per page) plus the record's place in the page, so
    no step orders a region's records in one task.
    """
    from loadcurve.operators.fetch import taken_pages

    taken = taken_pages(log).withColumn("_n", F.coalesce(F.array_size("data"), F.lit(0)))
    before = Window.partitionBy("run_id", "respondent").orderBy("page_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = taken.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    records = starts.select("run_id", "respondent", "_first",
                            F.posexplode("data").alias("_pos", "_r"))
    # A null record is landed as a record without values.
    line = F.coalesce(F.to_json(F.col("_r"), {"ignoreNullFields": "false"}),
                      F.lit(json.dumps(dict.fromkeys(RECORD_KEYS))))
    return records.select("run_id", "respondent", (F.col("_first") + F.col("_pos") + 1).cast("long").alias("line_no"),
                          line.alias("line"))


def region_file(region: str = "respondent") -> Column:
    """Name of the file that holds a region's records."""
    return F.concat(F.lit("region_demand_"), F.col(region), F.lit(".json"))


def landed_lines(log: DataFrame, landing_root: str) -> DataFrame:
    """The records a run kept, as landed lines (path, line_no, line).

    One file per run and region, ``<root>/<run_id>/region_demand_<region>.json``.
    """
    path = F.concat(F.lit(landing_root.rstrip("/") + "/"), F.col("run_id"), F.lit("/"), region_file())
    return kept_lines(log).select(path.alias("path"), "line_no", "line")


def land_records(log: DataFrame, landing_root: str, partial: bool = False) -> None:
    """Land what a fetch kept, as ``<root>/<run_id>/region_demand_<region>.json``.

    Each file replaces the earlier one of its run and region, and is complete
    when it appears.  A region with a page that never succeeded is left out
    unless ``partial``; its earlier file stays.  Each run's ``manifest.json``
    beside the files says what landed per region.
    """
    from loadcurve.operators.fetch import complete_regions, fetch_manifest

    if not partial:
        log = log.join(complete_regions(log), ["run_id", "respondent"], "left_semi")
    _write_files(kept_lines(log).select("run_id", region_file().alias("file"), "line_no", "line"), landing_root)
    regions = F.sort_array(F.collect_list(F.struct(
        "region", "rows", "api_total", "pages", "first_period", "last_period")))
    manifest = (fetch_manifest(log).groupBy("run_id").agg(regions.alias("regions"), F.sum("rows").alias("total_rows"))
                .select("run_id", F.lit("manifest.json").alias("file"), F.lit(1).alias("line_no"),
                        F.to_json(F.struct("run_id", "total_rows", "regions"), {"ignoreNullFields": "false"})
                        .alias("line")))
    _write_files(manifest, landing_root)


def _write_files(lines: DataFrame, root: str) -> None:
    """Write ``(run_id, file, line_no, line)`` as the files ``<root>/<run_id>/<file>``.

    Spark writes the files under a new staging folder; the driver then moves
    each to its name, one file-system call per run and region.
    """
    spark = lines.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{os.urandom(6).hex()}"
    (lines.repartition("run_id", "file").sortWithinPartitions("run_id", "file", "line_no")
     .select("run_id", "file", F.col("line").alias("value"))
     .write.partitionBy("run_id", "file").text(staging))
    written = (spark.read.schema("value string, run_id string, file string").text(staging)
               .select("run_id", "file", F.col("_metadata.file_path").alias("path")).distinct().collect())
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    # A rename that overwrites shows either the earlier file or the new one.
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for row in written:
        target = hadoop.Path(f"{root.rstrip('/')}/{row.run_id}/{row.file}")
        files.mkdirs(target.getParent())
        context.rename(hadoop.Path(spark._jvm.java.net.URI(row.path)), target, overwrite)
    files.delete(folder, True)
