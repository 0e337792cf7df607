"""What later deliveries changed in monthly figures that were already out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import utc_day, utc_month
from loadcurve.operators.clean import (
    DELIVERY_ORDER,
    FLAG_OK,
    by_hour,
    positive_median,
    quality_flag,
    typed_readings,
    winning_delivery,
)
from loadcurve.session import store


def first_midnight_after_start(bronze: DataFrame) -> dt.datetime | None:
    """The end, in UTC, of the day of the first load."""
    day = bronze.agg(F.min(utc_day("_ingested_at"))).first()[0]
    return day and dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def restated_months(bronze: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Months whose usable hours differ between the loads before ``cutoff`` and all loads.

    Each version is cleaned with its own medians, so a later load can also
    turn a reading usable, or not, that it did not bring itself.  The default
    cutoff ends the day of the first load.
    """
    cutoff = cutoff or first_midnight_after_start(bronze)
    readings = typed_readings(bronze).select("region_code", "hour_utc", "demand_mwh", *DELIVERY_ORDER)
    delivery = winning_delivery(("demand_mwh",))
    early = F.col("_ingested_at") < F.lit(cutoff).cast("timestamp")
    # Both versions of an hour come from one pass; an hour without a reading counts as one without a value.
    latest = store(by_hour(readings).agg(F.max(F.when(early, delivery)).alias("b"), F.max(delivery).alias("a"))
                   .select("region_code", "hour_utc", F.col("b.demand_mwh").alias("before"), F.col("a.demand_mwh").alias("after")))
    before, after = F.col("before"), F.col("after")
    hours = latest
    for version in ("before", "after"):
        median = positive_median(latest, value=version).withColumnRenamed("median_mwh", f"{version}_median")
        usable = quality_flag(F.col(version), F.col(f"{version}_median")) == FLAG_OK
        hours = hours.join(F.broadcast(median), "region_code", "left").withColumn(version, F.when(usable, F.col(version)))
    hours = hours.where(before.isNotNull() | after.isNotNull())
    months = hours.groupBy("region_code", utc_month("hour_utc").alias("month_utc")).agg(
        F.count_if(before.isNull()).alias("hours_added"), F.count_if(after.isNull()).alias("hours_removed"),
        F.count_if(before != after).alias("hours_revised"),
        F.avg("before").alias("avg_load_before_mw"), F.avg("after").alias("avg_load_after_mw"))
    return (months.where("hours_added + hours_removed + hours_revised > 0")
            .withColumn("change_pct", 100 * (F.col("avg_load_after_mw") / F.col("avg_load_before_mw") - 1)))
