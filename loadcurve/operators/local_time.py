"""Daily peaks by the clock on the wall, since days in UTC cut evening peaks apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import epoch_seconds


def local_clock(time: Column | str, zone: Column | str) -> Column:
    """An instant as the local date and time of ``zone``, daylight saving included, whatever the session's zone."""
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), epoch_seconds(time).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds
    return F.convert_timezone(F.lit("UTC"), F.col(zone) if isinstance(zone, str) else zone, utc)


def local_peak_hours(usable: DataFrame, zones: DataFrame, min_hours: int = 20) -> DataFrame:
    """Per region, local year and local hour: days that peak in it, their share and their mean peak.

    ``zones`` has ``(region_code, time_zone)``; regions without one are left
    out, as are local days with fewer than ``min_hours`` usable hours.  The
    hour that occurs twice in autumn counts as one.  A day's peak is its
    greatest load, the first one in a tie.
    """
    local = usable.join(zones, "region_code").withColumn("clock", local_clock("hour_utc", "time_zone"))
    first = F.struct("demand_mwh", (-epoch_seconds("hour_utc")).alias("earlier"), F.hour("clock").alias("peak_hour"))
    days = local.groupBy("region_code", F.to_date("clock").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.max(first).alias("peak")).where(F.col("hours") >= min_hours)
    peaks = days.groupBy("region_code", F.year("day").alias("year"), "peak.peak_hour").agg(
        F.count(F.lit(1)).alias("days"), F.avg("peak.demand_mwh").alias("avg_peak_mw"))
    years = peaks.groupBy("region_code", "year").agg(F.sum("days").alias("all_days"))
    return peaks.join(years, ["region_code", "year"]).select(
        "region_code", "year", "peak_hour", "days", (100 * F.col("days") / F.col("all_days")).alias("share_pct"), "avg_peak_mw")
