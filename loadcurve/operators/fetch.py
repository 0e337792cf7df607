"""Audits of the paged API fetch: pages taken, failures, short pages, retries,
and the reconciliation of landed files with each run's manifest.

The request log has one row per attempt (run, region, page offset, attempt,
HTTP status, reported total, records).  A page is *taken* when one of its
attempts succeeded (HTTP 200); its records are those of that attempt, the
one with the highest attempt number when several succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import file_name, strip_space

HTTP_OK = 200
# Statuses worth retrying: rate limit, server errors, and 599 for a network
# error without a response.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504, 599)
INTEGER_PATTERN = r"^[+-]?\d+\z"

PAGE_KEY = ("run_id", "respondent", "page_offset")


def integer_text(text) -> F.Column:
    """Text read as a whole number; NULL when it is not one."""
    t = strip_space(text)
    return F.when(F.regexp_like(t, F.lit(INTEGER_PATTERN)), t.try_cast("long"))


def _records(data="data") -> F.Column:
    return F.coalesce(F.array_size(F.col(data)), F.lit(0))


def taken_pages(pages: DataFrame) -> DataFrame:
    """One row per page with a successful attempt: that attempt's records.

    Reduced with a grouped ``max`` over (attempt, time, request id), so
    retries of one page never need a sort of the whole page group.
    """
    ok = pages.where(F.col("http_status") == F.lit(HTTP_OK))
    best = F.max(F.struct("attempt", "requested_at", "request_id", "api_total", "data"))
    return (ok.groupBy(*PAGE_KEY).agg(best.alias("_t"))
            .select(*PAGE_KEY, F.col("_t.request_id").alias("request_id"),
                    F.col("_t.api_total").alias("api_total"), F.col("_t.data").alias("data")))


def complete_regions(pages: DataFrame) -> DataFrame:
    """``(run_id, respondent)`` of the regions each of whose requested pages succeeded once."""
    succeeded = F.max(F.when(F.col("http_status") == HTTP_OK, 1).otherwise(0))
    return (pages.groupBy(*PAGE_KEY).agg(succeeded.alias("_ok"))
            .groupBy("run_id", "respondent").agg(F.min("_ok").alias("_ok"))
            .where("_ok = 1").select("run_id", "respondent"))


def fetch_outcome(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per run and region: whether it landed, and its rows as fetched, loaded and reported.

    ``bronze`` was loaded from the files that ``paged_api.land_records`` wrote for ``pages``.
    """
    parts = F.split("_source_file", "/")
    loaded = bronze.groupBy(
        F.element_at(parts, -2).alias("run_id"),
        F.regexp_extract(F.element_at(parts, -1), r"^region_demand_(.+)\.json\z", 1).alias("region")).agg(
        F.count(F.lit(1)).alias("loaded"))
    landed = complete_regions(pages).select("run_id", F.col("respondent").alias("region"), F.lit(True).alias("ok"))
    rows = F.coalesce("loaded", F.lit(0)).cast("long")
    return (fetch_manifest(pages).join(landed, ["run_id", "region"], "left").join(loaded, ["run_id", "region"], "left")
            .select("run_id", "region", F.coalesce("ok", F.lit(False)).alias("landed"),
                    F.col("rows").alias("rows_fetched"), rows.alias("rows_bronze"), "api_total",
                    F.coalesce(F.col("ok") & (F.col("rows") == rows) & (rows == F.col("api_total")), F.lit(False))
                    .alias("matches")))


def fetch_manifest(pages: DataFrame) -> DataFrame:
    """Per run and requested region: records landed, reported total, pages
    with records, first and last period, and whether it is complete."""
    requested = pages.select("run_id", "respondent").distinct()
    taken = taken_pages(pages).withColumn("_n", _records())
    nonempty_offset = F.when(F.col("_n") > 0, F.col("page_offset"))
    summary = taken.groupBy("run_id", "respondent").agg(
        F.sum("_n").alias("_rows"),
        F.count_if(F.col("_n") > 0).alias("_pages"),
        F.max_by("api_total", "page_offset").alias("_total_text"),
        F.min_by(F.col("data")[0]["period"], nonempty_offset).alias("first_period"),
        F.max_by(F.element_at("data", -1)["period"], nonempty_offset).alias("last_period"))
    out = requested.join(summary, ["run_id", "respondent"], "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    total = integer_text(F.col("_total_text"))
    return out.select(
        "run_id", F.col("respondent").alias("region"), rows.alias("rows"),
        total.alias("api_total"),
        F.coalesce(F.col("_pages"), F.lit(0)).cast("long").alias("pages"),
        "first_period", "last_period",
        F.coalesce(total.isNotNull() & (rows == total), F.lit(False)).alias("complete"))


def fetch_failures(pages: DataFrame) -> DataFrame:
    """Pages none of whose attempts succeeded, with the last status, whether
    every failure was retryable, and when the fetcher gave up."""
    order = F.struct("attempt", "requested_at", "request_id")
    grouped = pages.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == F.lit(HTTP_OK)).alias("_ok"),
        F.max_by(F.struct("http_status", "requested_at"), order).alias("_last"),
        F.bool_and(F.col("http_status").isin(*RETRYABLE_STATUSES)).alias("retryable"))
    return grouped.where(F.col("_ok") == 0).select(
        "run_id", F.col("respondent").alias("region"), "page_offset", "attempts",
        F.col("_last.http_status").alias("last_status"), "retryable",
        F.col("_last.requested_at").alias("gave_up_at"))


def short_fetch_pages(pages: DataFrame) -> DataFrame:
    """Successful attempts that returned fewer records than requested before
    the end of the data: rows silently lost."""
    total = integer_text(F.col("api_total"))
    records = _records()
    return (pages.where((F.col("http_status") == F.lit(HTTP_OK)) & total.isNotNull()
                        & (records < F.col("page_length"))
                        & (F.col("page_offset") + F.col("page_length") < total))
            .select("request_id", "run_id", F.col("respondent").alias("region"), "page_offset",
                    records.cast("long").alias("records"),
                    F.col("page_length").alias("expected"),
                    (F.col("page_length") - records).cast("long").alias("rows_lost")))


def fetch_retry_summary(pages: DataFrame) -> DataFrame:
    """Attempts per run, region and HTTP status, with distinct pages and the
    first and last attempt time."""
    return pages.groupBy("run_id", F.col("respondent").alias("region"), "http_status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("page_offset").alias("pages"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"))


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per run and requested region of the fetch manifests."""
    return manifests.select("run_id", F.explode("regions").alias("_e")).select(
        "run_id", F.col("_e.region").alias("region"), F.col("_e.rows").alias("rows"),
        F.col("_e.api_total").alias("api_total"))


def reconcile_manifest(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows landed per run and region against the manifest's rows and the
    API total.

    Files are first reduced to one row each (non-blank line count); a file
    belongs to every run whose id is one of its path's folder names, found
    with an equi-join on the exploded folder names.
    """
    name = file_name("path")
    code = F.regexp_extract(name, r"^region_demand_(.+)\.json$", 1)
    files = (lines.where(code != F.lit(""))
             .groupBy("path")
             .agg(F.count_if(~F.regexp_like(F.col("line"), F.lit(r"^\s*$"))).alias("rows_landed"))
             .select("rows_landed", code.alias("region"),
                     F.explode(F.array_distinct(F.slice(F.split("path", "/"), 1,
                                                        F.size(F.split("path", "/")) - 1)))
                     .alias("run_id")))
    entries = manifest_entries(manifests)
    runs = manifests.select("run_id").distinct()
    landed = (files.join(runs, "run_id", "left_semi")
              .groupBy("run_id", "region").agg(F.sum("rows_landed").alias("rows_landed")))
    out = landed.join(entries, ["run_id", "region"], "full")
    rows_landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long")
    matches = F.coalesce((rows_landed == F.col("rows")) & (F.col("rows") == F.col("api_total")),
                         F.lit(False))
    return out.select("run_id", "region", rows_landed.alias("rows_landed"), "rows", "api_total",
                      matches.alias("matches"))
