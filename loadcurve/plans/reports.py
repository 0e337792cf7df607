"""One function per named report, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the stored tables as Parquet:
``grid_readings`` (the bronze layer), ``landing_lines`` (raw landed lines),
``fetch_manifests`` and ``fetch_pages`` (the fetcher's manifests and request
log).  Each function reads what it needs and returns a lazy DataFrame.

The ``build_`` functions store their table, replacing its last version, and
return a scan of it.  Tables of one input folder share a database.

Clock values are fixed from the data so reruns agree: the as-of date is the
UTC date of the newest load in bronze, and the load time stamped on a
rebuilt bronze layer is the start of the day after the newest fetch.  Reports
that depend on the as-of date take another one as ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.expressions import utc_day
from loadcurve.functions.jsonline import RECORD_COLUMNS, decode_json_line
from loadcurve.operators import (
    audit,
    clean,
    day_ahead,
    fetch,
    forecast,
    gaps,
    growth,
    growth_breaks,
    quality,
    restatement,
    rollup,
    thresholds,
    trained_forecast as trained,
)
from loadcurve.plans import gold_releases, incremental, layers
from loadcurve.session import materialize, scratch_path
from loadcurve.sources import landing, paged_api, tables
from loadcurve.streaming import bronze as bronze_stream
from loadcurve.streaming import daily as daily_stream
from loadcurve.streaming import latest as latest_stream

BRONZE_TABLE = "grid_readings"
LINES_TABLE = "landing_lines"
MANIFEST_TABLE = "fetch_manifests"
PAGES_TABLE = "fetch_pages"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, BRONZE_TABLE)


def latest_load_date(bronze_df: DataFrame) -> dt.date | None:
    """UTC date of the newest load time: the as-of date of a fetch."""
    row = bronze_df.agg(F.max(utc_day("_ingested_at")).alias("d")).first()
    return row["d"] if row else None


def fetch_day_after(manifests: DataFrame) -> dt.datetime:
    """Start of the UTC day after the newest fetch in the manifests."""
    newest = F.max(F.to_date(F.substring("fetched_at_utc", 1, 10)))
    day = manifests.agg(newest.alias("d")).first()["d"]
    day = day or dt.date(1970, 1, 1)
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def database_of(spark: SparkSession, tables_dir: str) -> str:
    """The database that holds what is built from ``tables_dir``, created if absent."""
    database = f"loadcurve_{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(database):
        tables.ensure_database(spark, database, scratch_path(spark, database))
    return database


def _stored(df: DataFrame, tables_dir: str, layer: str) -> DataFrame:
    return layers.store_layer(df, database_of(df.sparkSession, tables_dir), layer)


# Silver and the layers above it.

def silver(spark, tables_dir):
    return clean.build_silver(bronze(spark, tables_dir))


def readings(spark, tables_dir):
    """Silver without the texts of the deliveries, which most reports don't read."""
    return clean.build_silver(bronze(spark, tables_dir), columns=clean.READING_COLUMNS)


def _daily(spark, tables_dir):
    return rollup.daily_rollup(clean.usable_readings(readings(spark, tables_dir)))


def _monthly(spark, tables_dir):
    return rollup.monthly_rollup(clean.usable_readings(readings(spark, tables_dir)))


def _closed(spark, tables_dir, as_of=None):
    # Several branches of the growth queries read the months: one row per region and month.
    monthly = materialize(_monthly(spark, tables_dir))
    return growth.closed_months(monthly, as_of or latest_load_date(bronze(spark, tables_dir)))


def _growth(spark, tables_dir, as_of=None):
    return growth.build_growth(_closed(spark, tables_dir, as_of))


def _eligible(spark, tables_dir):
    return forecast.eligible_days(_daily(spark, tables_dir))


def _predictions(spark, tables_dir):
    return forecast.lag_baselines(_eligible(spark, tables_dir))


def _window(spark, tables_dir):
    return forecast.evaluation_window(_predictions(spark, tables_dir))


def _scores(spark, tables_dir):
    return materialize(forecast.forecast_scores(forecast.forecast_errors(_window(spark, tables_dir))))


def _winners(spark, tables_dir):
    return forecast.forecast_winners(_scores(spark, tables_dir))


# Bronze checks.

def landing_profile(spark, tables_dir):
    return audit.landing_profile(bronze(spark, tables_dir))


def rescue_audit(spark, tables_dir):
    return audit.rescue_audit(bronze(spark, tables_dir))


def rescued_sample(spark, tables_dir):
    return audit.rescued_sample(bronze(spark, tables_dir))


def rescued_fields_by_file(spark, tables_dir):
    return audit.rescued_fields_by_file(bronze(spark, tables_dir))


# Cleaning and quality.

def invalid_period_rows(spark, tables_dir):
    return layers.store_quarantine(bronze(spark, tables_dir), database_of(spark, tables_dir))


def build_silver(spark, tables_dir):
    invalid_period_rows(spark, tables_dir)
    return _stored(silver(spark, tables_dir), tables_dir, "silver")


def approx_positive_median(spark, tables_dir):
    deduped = clean.dedupe_latest(clean.typed_readings(bronze(spark, tables_dir)))
    return clean.positive_median(deduped, exact=False)


def cleaning_audit(spark, tables_dir):
    b = bronze(spark, tables_dir)
    return quality.cleaning_audit(b, clean.build_silver(b))


def flag_counts(spark, tables_dir):
    return quality.flag_counts(readings(spark, tables_dir))


def flagged_sample(spark, tables_dir):
    return quality.flagged_sample(silver(spark, tables_dir))


def build_coverage(spark, tables_dir):
    return _stored(quality.hourly_coverage(readings(spark, tables_dir)), tables_dir, "coverage")


def coverage_report(spark, tables_dir):
    return quality.coverage_report(quality.hourly_coverage(readings(spark, tables_dir)))


def missing_hour_ranges(spark, tables_dir):
    return quality.missing_hour_ranges(clean.typed_readings(bronze(spark, tables_dir)))


def region_quality_scorecard(spark, tables_dir):
    b = bronze(spark, tables_dir)
    s = clean.build_silver(b)
    return quality.region_quality_scorecard(b, s, quality.hourly_coverage(s))


def duplicate_deliveries(spark, tables_dir):
    return quality.duplicate_deliveries(bronze(spark, tables_dir))


def region_name_changes(spark, tables_dir):
    return quality.region_name_changes(bronze(spark, tables_dir))


def ingest_lag_profile(spark, tables_dir):
    return quality.ingest_lag_profile(bronze(spark, tables_dir))


def flag_threshold_sweep(spark, tables_dir):
    deduped = materialize(clean.dedupe_latest(clean.typed_readings(bronze(spark, tables_dir))))
    return thresholds.flag_threshold_sweep(deduped, clean.positive_median(deduped))


def restated_months(spark, tables_dir, cutoff: dt.datetime | None = None):
    return restatement.restated_months(bronze(spark, tables_dir), cutoff)


def complete_hourly_series(spark, tables_dir, max_line_hours=3):
    return gaps.complete_hourly_series(clean.usable_readings(readings(spark, tables_dir)), max_line_hours)


# Gold rollups and growth.

def build_daily(spark, tables_dir):
    return _stored(_daily(spark, tables_dir), tables_dir, "daily")


def build_monthly(spark, tables_dir):
    return _stored(_monthly(spark, tables_dir), tables_dir, "monthly")


def daily_trend(spark, tables_dir):
    return rollup.daily_trend(_daily(spark, tables_dir))


def closed_months(spark, tables_dir):
    return _closed(spark, tables_dir)


def month_bounds(spark, tables_dir):
    return growth.month_bounds(_closed(spark, tables_dir))


def growth_windows(spark, tables_dir):
    return growth.growth_windows(_closed(spark, tables_dir))


def build_growth(spark, tables_dir, as_of=None):
    return _stored(_growth(spark, tables_dir, as_of), tables_dir, "growth")


def growth_leaderboard(spark, tables_dir, as_of=None):
    return growth.growth_leaderboard(_growth(spark, tables_dir, as_of))


def growth_extremes(spark, tables_dir, as_of=None, k=3):
    return growth.growth_extremes(materialize(_growth(spark, tables_dir, as_of)), k)


def compare_to_total(spark, tables_dir, as_of=None):
    return growth.compare_to_total(materialize(_growth(spark, tables_dir, as_of)))


def growth_with_derived_years(spark, tables_dir, as_of=None):
    closed = _closed(spark, tables_dir, as_of)
    return growth.growth_with_derived_years(growth.build_growth(closed),
                                            growth.month_bounds(closed))


def incomplete_months(spark, tables_dir):
    return growth.incomplete_months(_closed(spark, tables_dir))


def load_factor_by_month(spark, tables_dir):
    return rollup.load_factor_by_month(_monthly(spark, tables_dir))


def weekday_weekend_load(spark, tables_dir):
    return rollup.weekday_weekend_load(clean.usable_readings(readings(spark, tables_dir)))


def annual_load_growth(spark, tables_dir):
    return growth.annual_load_growth(_closed(spark, tables_dir))


def hour_of_day_profile(spark, tables_dir):
    return rollup.hour_of_day_profile(clean.usable_readings(readings(spark, tables_dir)))


def baseload_growth(spark, tables_dir, min_hours=20, as_of=None):
    """Whether each region's daily floor grows faster than its peak."""
    b = bronze(spark, tables_dir)
    usable = clean.usable_readings(clean.build_silver(b, columns=clean.READING_COLUMNS))
    closed = growth.closed_months(rollup.monthly_rollup(usable), as_of or latest_load_date(b))
    return growth.baseload_growth(usable, growth.month_bounds(closed), min_hours)


def growth_break_dates(spark, tables_dir, min_hours=20, min_days=90):
    usable = clean.usable_readings(readings(spark, tables_dir))
    return growth_breaks.growth_break_dates(materialize(growth_breaks.daily_growth(usable, min_hours)), min_days)


# Forecasts.

def eligible_days(spark, tables_dir):
    return _eligible(spark, tables_dir)


def history_summary(spark, tables_dir):
    return forecast.history_summary(_eligible(spark, tables_dir))


def latest_days(spark, tables_dir):
    return forecast.latest_days(_eligible(spark, tables_dir))


def baseline_predictions(spark, tables_dir):
    return _predictions(spark, tables_dir)


def calendar_baseline_predictions(spark, tables_dir):
    return forecast.calendar_baselines(_eligible(spark, tables_dir))


def evaluation_window(spark, tables_dir):
    return _window(spark, tables_dir)


def forecast_errors_long(spark, tables_dir):
    return forecast.forecast_errors(_window(spark, tables_dir))


def build_forecast_eval(spark, tables_dir):
    return _stored(_scores(spark, tables_dir), tables_dir, "forecast_eval")


def forecast_winners(spark, tables_dir):
    return _winners(spark, tables_dir)


def mae_winners(spark, tables_dir):
    return forecast.forecast_winners(_scores(spark, tables_dir), metric="mae_mw")


def method_wins(spark, tables_dir):
    return forecast.method_wins(_winners(spark, tables_dir))


def method_summary(spark, tables_dir):
    return forecast.method_summary(_scores(spark, tables_dir))


def winner_margin(spark, tables_dir):
    return forecast.winner_margin(_scores(spark, tables_dir))


def forecast_scoreboard(spark, tables_dir):
    return forecast.forecast_scoreboard(_scores(spark, tables_dir))


def forecast_extremes(spark, tables_dir):
    return forecast.forecast_extremes(_winners(spark, tables_dir))


def next_day_forecast(spark, tables_dir):
    """Each region's load on the day after its newest, by its best baseline."""
    eligible = materialize(_eligible(spark, tables_dir))
    window = forecast.evaluation_window(forecast.lag_baselines(eligible))
    return forecast.next_day_forecast(eligible, forecast.forecast_scores(forecast.forecast_errors(window)))


def trained_load_forecast(spark, tables_dir):
    """A forecast that learns from all days before the scoring window, for each row in it."""
    return trained.trained_forecast(_eligible(spark, tables_dir)).drop(*forecast.METHODS.values())


def trained_forecast_scores(spark, tables_dir):
    """The trained forecast against the three naive ones, per region."""
    return trained.trained_forecast_scores(trained.trained_forecast(_eligible(spark, tables_dir)))


def day_ahead_forecast_score(spark, tables_dir, min_hours=forecast.MIN_HOURS):
    """The grid operators' own forecasts against actual load and the three naive ones."""
    b = bronze(spark, tables_dir)
    usable = clean.usable_readings(clean.build_silver(b, columns=clean.READING_COLUMNS))
    predictions = forecast.lag_baselines(forecast.eligible_days(rollup.daily_rollup(usable), min_hours))
    return day_ahead.day_ahead_forecast_score(b, usable, predictions, min_hours)


# Landing files and the fetch log.

def build_bronze(spark, tables_dir):
    rows = landing.bronze_from_lines(load(spark, tables_dir, LINES_TABLE),
                                     fetch_day_after(load(spark, tables_dir, MANIFEST_TABLE)))
    return _stored(rows, tables_dir, "bronze")


def landing_inventory(spark, tables_dir):
    return landing.landing_inventory(load(spark, tables_dir, LINES_TABLE))


def landing_schema_profile(spark, tables_dir):
    return landing.landing_schema_profile(load(spark, tables_dir, LINES_TABLE))


def malformed_landing_lines(spark, tables_dir):
    return landing.malformed_landing_lines(load(spark, tables_dir, LINES_TABLE))


def reconcile_manifest(spark, tables_dir):
    return fetch.reconcile_manifest(load(spark, tables_dir, LINES_TABLE),
                                    load(spark, tables_dir, MANIFEST_TABLE))


def fetch_manifest(spark, tables_dir):
    return fetch.fetch_manifest(load(spark, tables_dir, PAGES_TABLE))


def fetch_failures(spark, tables_dir):
    return fetch.fetch_failures(load(spark, tables_dir, PAGES_TABLE))


def short_fetch_pages(spark, tables_dir):
    return fetch.short_fetch_pages(load(spark, tables_dir, PAGES_TABLE))


def fetch_retry_summary(spark, tables_dir):
    return fetch.fetch_retry_summary(load(spark, tables_dir, PAGES_TABLE))


def fetched_lines(spark, tables_dir):
    """The lines that all recorded fetches leave in the landing folder."""
    return paged_api.landed_lines(load(spark, tables_dir, PAGES_TABLE), "file:/landing")


def land_fetched_pages(spark, tables_dir):
    """Every kept record of the request log, landed as files and read back."""
    root = scratch_path(spark, "landing")
    paged_api.land_records(load(spark, tables_dir, PAGES_TABLE), root, partial=True)
    lines = landing.region_lines(landing.read_landing_folder(spark, root))
    parts = F.split("path", "/")
    return lines.withColumn("_d", decode_json_line("line")).select(
        F.element_at(parts, -2).alias("run_id"),
        F.regexp_extract(F.element_at(parts, -1), landing.REGION_FILE_CODE, 1).alias("region"), "line_no",
        *(F.col(f"_d.{c}").alias(c) for c in RECORD_COLUMNS))


def fetch_to_bronze(spark, tables_dir):
    """From the request log to bronze: complete regions landed, loaded and reconciled."""
    pages = load(spark, tables_dir, PAGES_TABLE)
    root = scratch_path(spark, "landing")
    paged_api.land_records(pages, root)
    rows = landing.bronze_from_lines(landing.read_landing_folder(spark, root),
                                     pages.agg(F.max("requested_at")).first()[0])
    stored = tables.replace_table(rows, database_of(spark, tables_dir), "bronze_fetched_demand",
                                  "Bronze rows of the regions that a fetch got in full")
    return fetch.fetch_outcome(pages, stored)


# Whole job, incremental merge and streams.

def refresh_all_layers(spark, tables_dir):
    """Landed lines to forecast scores, all seven tables, clock values fixed
    from the fetch manifests."""
    ingested_at = fetch_day_after(load(spark, tables_dir, MANIFEST_TABLE))
    return layers.run_layers(spark, database_of(spark, tables_dir), run_tag=str(ingested_at.date()),
                             lines=load(spark, tables_dir, LINES_TABLE),
                             ingested_at=ingested_at, as_of=ingested_at.date())


def resume_from_bronze(spark, tables_dir):
    """Silver onward from the stored bronze layer.  The run is cut after the
    daily table and resumed at the first layer it had not written."""
    b = bronze(spark, tables_dir)
    as_of = latest_load_date(b)
    database, run = database_of(spark, tables_dir), f"resumed-{os.urandom(6).hex()}"
    layers.run_layers(spark, database, run_tag=run, bronze=b, as_of=as_of, start="silver",
                      stop_after="daily")
    return layers.run_layers(spark, database, run_tag=run, bronze=b, as_of=as_of, start="auto")


def publish_gold_releases(spark, tables_dir):
    """The gold tables published together after each day of loads, and what each release held."""
    return gold_releases.publish_gold_releases(bronze(spark, tables_dir), database_of(spark, tables_dir))


def upsert_silver_hours(spark, tables_dir, cutoff: dt.datetime | None = None):
    """Silver built from the loads up to ``cutoff``, then merged one load at a time.

    ``cutoff`` is the first load time unless given.  Later rows are first split
    by load, so each merge reads only its own.
    """
    b = bronze(spark, tables_dir)
    path = scratch_path(spark, "silver_upsert")
    # Whole microseconds, since a local clock time can stand for two instants.
    timed = b.withColumn("_load", F.unix_micros("_ingested_at"))
    loads = sorted(row[0] for row in timed.select("_load").distinct().collect())
    if not loads:
        return clean.build_silver(b)
    first = loads[0]
    if cutoff is not None:
        cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
        first = (cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    incremental.initial_silver(spark, timed.where(F.col("_load") <= first).drop("_load"), f"{path}/silver")
    timed.where(F.col("_load") > first).write.partitionBy("_load").parquet(f"{path}/loads")
    for load_time in (load_time for load_time in loads if load_time > first):
        batch = spark.read.schema(b.schema).parquet(f"{path}/loads/_load={load_time}")
        incremental.merge_batch(spark, f"{path}/silver", batch)
    return incremental.read_silver(spark, f"{path}/silver")


def _bronze_stream(spark, tables_dir):
    """The stored bronze table as a stream, whether it is one file or a folder of them."""
    table = bronze(spark, tables_dir)
    reader = spark.readStream.schema(table.schema).option("maxFileAge", bronze_stream.MAX_FILE_AGE)
    first = table.select("_metadata.file_name").first()
    if first and first[0] == f"{BRONZE_TABLE}.parquet":
        return reader.option("pathGlobFilter", f"{BRONZE_TABLE}.parquet").parquet(tables_dir)
    return reader.parquet(f"{tables_dir}/{BRONZE_TABLE}.parquet")


def stream_latest_readings(spark, tables_dir):
    """Bronze read as a stream into the keyed latest-readings table."""
    root = scratch_path(spark, "latest_readings")
    query = latest_stream.start_latest_readings(_bronze_stream(spark, tables_dir),
                                                f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return latest_stream.current_readings(spark, f"{root}/table")


def stream_daily_rollup(spark, tables_dir):
    """Bronze read as a stream, keeping the daily table current."""
    root = scratch_path(spark, "daily_rollup")
    query = daily_stream.start_daily_rollup(_bronze_stream(spark, tables_dir),
                                            f"{root}/tables", f"{root}/checkpoint")
    query.awaitTermination()
    return daily_stream.current_daily(spark, f"{root}/tables")
