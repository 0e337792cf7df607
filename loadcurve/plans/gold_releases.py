"""The gold tables published anew after each day of loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import utc_day
from loadcurve.operators import clean, forecast, growth, rollup
from loadcurve.plans.incremental import merge_batch
from loadcurve.plans.layers import TABLE_OF
from loadcurve.session import materialize, scratch_path
from loadcurve.sources import releases
from loadcurve.sources.parts import DEFAULT_BUCKETS, read_summary


DAILY, MONTHLY = "daily", "monthly"
DAILY_SCHEMA = ("region_code string, region_name string, day_utc date, avg_load_mw double, peak_load_mw double, "
                "hours_ok long")
MONTHLY_SCHEMA = ("region_code string, region_name string, month_utc date, energy_mwh double, avg_load_mw double, "
                  "peak_load_mw double, hours_ok long, completeness double")
ROLLUPS = {DAILY: lambda silver: rollup.daily_rollup(clean.usable_readings(silver)),
           MONTHLY: lambda silver: rollup.monthly_rollup(clean.usable_readings(silver))}


def gold_tables(bronze: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The four gold tables, by table name, as they follow from ``bronze`` on the day ``as_of``."""
    silver = clean.build_silver(bronze)
    return from_rollups(*(materialize(ROLLUPS[name](silver)) for name in (DAILY, MONTHLY)), as_of)


def from_rollups(daily: DataFrame, monthly: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The four gold tables, of which the daily and the monthly one are given."""
    window = forecast.evaluation_window(forecast.lag_baselines(forecast.eligible_days(daily)))
    return {TABLE_OF["daily"]: daily, TABLE_OF["monthly"]: monthly,
            TABLE_OF["growth"]: growth.build_growth(growth.closed_months(monthly, as_of)),
            TABLE_OF["forecast_eval"]: forecast.forecast_scores(forecast.forecast_errors(window))}


def release_summary(release: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """Per region and name of a release: newest day, usable hours and growth."""
    regions = release[TABLE_OF["daily"]].groupBy("region_code", "region_name").agg(
        F.max("day_utc").alias("last_day"), F.sum("hours_ok").alias("hours_ok"))
    rates = release[TABLE_OF["growth"]].select(F.col("region_code").alias("code"), F.col("region_name").alias("name"),
                                               "yoy_growth_pct", "yoy_rank")
    same = (F.col("region_code") == F.col("code")) & F.col("region_name").eqNullSafe(F.col("name"))
    return regions.join(rates, same, "left").select(
        F.lit(day).alias("release_day"), "region_code", "region_name", "last_day", "hours_ok", "yoy_growth_pct", "yoy_rank")


def publish_gold_releases(bronze: DataFrame, database: str) -> DataFrame:
    """One release for each UTC day of loads, oldest first; returns what each release held by region.

    A release has all rows loaded by the end of its day.  Each day's rows are
    merged into one silver table, which keeps both rollups current, so a
    release costs as much as the months that its day changed.  Its summary is
    taken from the published tables, as a reader finds them.
    """
    spark, path = bronze.sparkSession, scratch_path(bronze.sparkSession, "release-summaries")
    silver = scratch_path(spark, "release-silver")
    load_day = utc_day("_ingested_at")
    days = sorted(row[0] for row in bronze.select(load_day.alias("day")).distinct().collect())
    for day in days:
        merge_batch(spark, silver, bronze.where(load_day == F.lit(day)), summaries=ROLLUPS)
        daily = read_summary(spark, silver, DAILY, DAILY_SCHEMA, "day_utc", DEFAULT_BUCKETS)
        monthly = read_summary(spark, silver, MONTHLY, MONTHLY_SCHEMA, "month_utc", DEFAULT_BUCKETS)
        releases.publish(spark, database, from_rollups(daily, monthly, day), str(day))
        release_summary(releases.open_release(spark, database), day).write.parquet(f"{path}/{day}")
    nothing = spark.createDataFrame([], "release_day date, region_code string, region_name string, last_day date, "
                                        "hours_ok long, yoy_growth_pct double, yoy_rank int")
    return reduce(DataFrame.unionByName, [spark.read.schema(nothing.schema).parquet(f"{path}/{day}") for day in days], nothing)
