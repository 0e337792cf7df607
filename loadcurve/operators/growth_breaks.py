"""The day on which a region's growth changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import utc_day

# A year of whole weeks, so that equal weekdays are compared.
YEAR_DAYS = 364


def daily_growth(usable: DataFrame, min_hours: int = 20) -> DataFrame:
    """``(region_code, day, growth)``: percent change of a day's mean load from 364 days before, all names together."""
    loads = (usable.groupBy("region_code", utc_day("hour_utc").alias("day"))
             .agg(F.avg("demand_mwh").alias("load"), F.count(F.lit(1)).alias("hours")).where(F.col("hours") >= min_hours))
    year_before = Window.partitionBy("region_code").orderBy(F.unix_date("day")).rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    growth = 100 * (F.col("load") / F.first("load").over(year_before) - 1)
    return loads.select("region_code", "day", growth.alias("growth")).where("growth IS NOT NULL")


def growth_break_dates(growth: DataFrame, min_days: int = 90) -> DataFrame:
    """Per region, the split of its growth values into two parts that fit their own means best.

    ``explained`` is the share of the squared deviations that the split takes
    away: near 0 there is no real break, and null if all values are equal.
    Each part has at least ``min_days`` values; regions with fewer than twice
    as many are left out.  Of equal splits, the earliest counts.  A region's
    window has one row a day.
    """
    means = growth.groupBy("region_code").agg(F.avg("growth").alias("mean"), F.count(F.lit(1)).alias("n"),
                                              (F.max("growth") > F.min("growth")).alias("varies"))
    # Taken from the mean, running sums keep their precision.
    rows = growth.join(means.where(F.col("n") >= 2 * min_days), "region_code").withColumn("x", F.col("growth") - F.col("mean"))
    order = Window.partitionBy("region_code").orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.select("*", F.count(F.lit(1)).over(earlier).alias("k"), F.sum("x").over(earlier).alias("left"),
                       F.sum("x").over(Window.partitionBy("region_code")).alias("whole"),
                       F.sum(F.col("x") * F.col("x")).over(Window.partitionBy("region_code")).alias("squares"))
    right, later = F.col("whole") - F.col("left"), F.col("n") - F.col("k")
    splits = sums.where((F.col("k") >= min_days) & (later >= min_days)).withColumn(
        "gain", F.col("left") * F.col("left") / F.col("k") + right * right / later)
    best = splits.groupBy("region_code").agg(F.max(F.struct(
        F.when(F.col("varies"), F.col("gain")).otherwise(0.0).alias("gain"), (-F.unix_date("day")).alias("early"), "day",
        (F.col("mean") + F.col("left") / F.col("k")).alias("growth_before_pct"),
        (F.col("mean") + right / later).alias("growth_after_pct"), "squares", "varies")).alias("b"))
    return best.select("region_code", F.col("b.day").alias("break_day"), "b.growth_before_pct", "b.growth_after_pct",
                       F.when(F.col("b.varies"), F.col("b.gain") / F.col("b.squares")).alias("explained"))
