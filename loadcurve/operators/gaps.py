"""An hourly series without holes, with estimates marked as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import SECONDS_PER_HOUR, epoch_seconds

HOURS_PER_WEEK = 168


def complete_hourly_series(usable: DataFrame, max_line_hours: int = 3) -> DataFrame:
    """``(region_code, hour_utc, load_mw, source)`` for every hour from a region's first to its last usable one.

    ``source`` is "measured" for readings, "line" for estimates on the
    straight line across a gap of at most ``max_line_hours``, "weeks" in
    longer gaps for the mean of the nearest readings a whole number of weeks
    before and after, and "none" where there are neither.  Estimates use
    readings only.  Both windows sort the hours of one region, whose number
    the calendar bounds.
    """
    hour = F.floor(epoch_seconds("hour_utc") / SECONDS_PER_HOUR).alias("hour")
    readings = usable.select("region_code", hour, F.col("demand_mwh").alias("load"))
    order = Window.partitionBy("region_code").orderBy("hour")
    ahead = readings.select("*", F.lead("hour").over(order).alias("next_hour"), F.lead("load").over(order).alias("next_load"))
    # Each reading also stands for the gap that follows it.
    width = F.coalesce(F.col("next_hour") - F.col("hour"), F.lit(1))
    hours = ahead.withColumn("width", width).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("width") - 1)).alias("step")).select(
        "region_code", (F.col("hour") + F.col("step")).alias("hour"), "width", "step",
        F.when(F.col("step") == 0, F.col("load")).alias("measured"),
        (F.col("load") + (F.col("next_load") - F.col("load")) * F.col("step") / F.col("width")).alias("line"))
    same = Window.partitionBy("region_code", F.pmod("hour", F.lit(HOURS_PER_WEEK))).orderBy("hour")
    before = F.last("measured", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("measured", ignorenulls=True).over(same.rowsBetween(1, Window.unboundedFollowing))
    known = hours.select("*", before.alias("before"), after.alias("after"))
    weeks = (F.coalesce("before", "after") + F.coalesce("after", "before")) / 2
    short = F.col("width") - 1 <= max_line_hours
    source = (F.when(F.col("step") == 0, "measured").when(short, "line").when(weeks.isNotNull(), "weeks").otherwise("none"))
    load = F.when(F.col("step") == 0, F.col("measured")).when(short, F.col("line")).otherwise(weeks)
    return known.select("region_code", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_utc"),
                        load.alias("load_mw"), source.alias("source"))
