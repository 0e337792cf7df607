"""The layered job: landed lines to bronze, silver, gold and forecast scores.

Each layer is built from the stored layer before it and replaces its table
(rows, schema and comment).  Every table is tagged with the run's tag, so a
stopped run restarted with the same tag and ``start="auto"`` resumes at the
first layer that run has not yet written, reading the earlier layers from
storage.  Clock values (load time, as-of date) are parameters, so a rerun
with the same values writes identical tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import clean, forecast, growth, quality, rollup
from loadcurve.sources import landing, tables

RUN_TAG_PROPERTY = "loadcurve.run_tag"

# Layer name, table name and table comment, in build order.
LAYERS = (
    ("bronze", "bronze_region_demand",
     "One row per landed record, fields kept as text, with file, load time and what did not fit"),
    ("silver", "silver_hourly_demand",
     "The latest delivery of each region and hour as a number, labelled if it looks wrong"),
    ("coverage", "silver_dq_coverage",
     "How many hours each region should have, has, and can use"),
    ("daily", "gold_region_daily",
     "Mean and highest load of each region and day in UTC, from hours labelled ok"),
    ("monthly", "gold_region_monthly",
     "Energy, mean and highest load of each region and month, and the share of hours behind them"),
    ("growth", "gold_region_growth",
     "Change of each region's mean load over one year and four, with its rank"),
    ("forecast_eval", "gold_region_forecast_eval",
     "Errors of three simple next-day forecasts over the last weeks, by region"),
)
# Demand rows left out of silver because their period names no hour.
QUARANTINE_TABLE = "quarantine_region_demand"
QUARANTINE_COMMENT = "Landed demand rows whose period is missing or not a real UTC hour"
LAYER_NAMES = tuple(name for name, _, _ in LAYERS)
TABLE_OF = {name: table for name, table, _ in LAYERS}


def _tagged(spark: SparkSession, database: str, table: str, run_tag: str) -> bool:
    if not tables.table_exists(spark, database, table):
        return False
    rows = spark.sql(f"SHOW TBLPROPERTIES {tables.qualified(database, table)}").collect()
    return any(r["key"] == RUN_TAG_PROPERTY and r["value"] == run_tag for r in rows)


def first_unwritten_layer(spark: SparkSession, database: str, run_tag: str,
                          layers: tuple[str, ...] = LAYER_NAMES) -> str | None:
    """The first layer whose table was not written by the run ``run_tag``."""
    for name in layers:
        if not _tagged(spark, database, TABLE_OF[name], run_tag):
            return name
    return None


def store_layer(df: DataFrame, database: str, layer: str, run_tag: str | None = None) -> DataFrame:
    """Replace the stored table of ``layer`` and return a scan of it."""
    table = TABLE_OF[layer]
    comment = next(c for n, _, c in LAYERS if n == layer)
    stored = tables.replace_table(df, database, table, comment)
    if run_tag:
        df.sparkSession.sql(f"ALTER TABLE {tables.qualified(database, table)} SET TBLPROPERTIES "
                            f"('{RUN_TAG_PROPERTY}' = '{run_tag}')")
    return stored


def store_quarantine(bronze: DataFrame, database: str) -> DataFrame:
    """Replace the table of demand rows without a valid period; return a scan of it."""
    return tables.replace_table(clean.invalid_period_rows(bronze), database, QUARANTINE_TABLE,
                                QUARANTINE_COMMENT)


def _builders(as_of, min_hours: int, eval_days: int, total_key: str):
    def silver(read):
        return clean.build_silver(read("bronze"))

    def coverage(read):
        return quality.hourly_coverage(read("silver"))

    def daily(read):
        return rollup.daily_rollup(clean.usable_readings(read("silver")))

    def monthly(read):
        return rollup.monthly_rollup(clean.usable_readings(read("silver")))

    def growth_table(read):
        return growth.build_growth(growth.closed_months(read("monthly"), as_of), total_key)

    def forecast_eval(read):
        eligible = forecast.eligible_days(read("daily"), min_hours)
        window = forecast.evaluation_window(forecast.lag_baselines(eligible), eval_days)
        return forecast.forecast_scores(forecast.forecast_errors(window))

    return {"silver": silver, "coverage": coverage, "daily": daily, "monthly": monthly,
            "growth": growth_table, "forecast_eval": forecast_eval}


def table_counts(spark: SparkSession, database: str, layers: tuple[str, ...]) -> DataFrame:
    """(table_name, rows) of the stored tables of ``layers`` written so far."""
    parts = [tables.read_table(spark, database, TABLE_OF[name])
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(TABLE_OF[name]).alias("table_name"), "rows")
             for name in layers if tables.table_exists(spark, database, TABLE_OF[name])]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def run_layers(spark: SparkSession, database: str, *, run_tag: str,
               lines: DataFrame | None = None, bronze: DataFrame | None = None,
               start: str = "bronze", ingested_at: dt.datetime | str | None = None,
               as_of: dt.date | str | None = None, min_hours: int = forecast.MIN_HOURS,
               eval_days: int = forecast.EVAL_DAYS, total_key: str = growth.TOTAL_KEY,
               location: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Build the layers from ``start`` onward and return their row counts.

    ``lines`` (path, line_no, line) feeds the bronze layer.  When ``bronze``
    is given it is the stored bronze layer and only silver onward is built.
    ``start="auto"`` resumes at the first layer not yet written by
    ``run_tag``; ``stop_after`` ends the run after the named layer.
    """
    tables.ensure_database(spark, database, location)
    layers = LAYER_NAMES if bronze is None else LAYER_NAMES[1:]
    if start == "auto":
        start = first_unwritten_layer(spark, database, run_tag, layers) or layers[-1]
    if start not in layers:
        raise ValueError(f"start must be one of {layers}")

    def read(layer: str) -> DataFrame:
        if layer == "bronze" and bronze is not None:
            return bronze
        return tables.read_table(spark, database, TABLE_OF[layer])

    build = _builders(as_of, min_hours, eval_days, total_key)
    for layer in layers[layers.index(start):]:
        if layer == "bronze":
            if lines is None:
                raise ValueError("landed lines are needed to build bronze")
            df = landing.bronze_from_lines(lines, ingested_at)
        else:
            df = build[layer](read)
        if layer == "silver":
            store_quarantine(read("bronze"), database)
        store_layer(df, database, layer, run_tag)
        if layer == stop_after:
            break
    return table_counts(spark, database, layers)
