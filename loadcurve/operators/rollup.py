"""Gold rollups of usable hours by UTC day and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import days_in_month, round_half_up, utc_day, utc_month

DAILY_COLUMNS = ("region_code", "region_name", "day_utc", "avg_load_mw", "peak_load_mw",
                 "hours_ok")
MONTHLY_COLUMNS = ("region_code", "region_name", "month_utc", "energy_mwh", "avg_load_mw",
                   "peak_load_mw", "hours_ok", "completeness")


def daily_rollup(usable: DataFrame) -> DataFrame:
    """Mean, peak and count of usable hours per region, name and UTC day.

    Grouping by the name as well means a region renamed mid-day gives one row
    per name.  Days without a usable hour have no row.
    """
    return (usable.groupBy("region_code", "region_name", utc_day("hour_utc").alias("day_utc"))
            .agg(F.avg("demand_mwh").alias("avg_load_mw"),
                 F.max("demand_mwh").alias("peak_load_mw"),
                 F.count(F.lit(1)).alias("hours_ok")))


def monthly_rollup(usable: DataFrame) -> DataFrame:
    """Energy, mean, peak and count per region, name and UTC month, with
    completeness = usable hours / (days in month x 24), 4 places."""
    agg = (usable.groupBy("region_code", "region_name", utc_month("hour_utc").alias("month_utc"))
           .agg(F.sum("demand_mwh").alias("energy_mwh"),
                F.avg("demand_mwh").alias("avg_load_mw"),
                F.max("demand_mwh").alias("peak_load_mw"),
                F.count(F.lit(1)).alias("hours_ok")))
    return agg.withColumn(
        "completeness",
        round_half_up(F.col("hours_ok") / (days_in_month("month_utc") * 24), 4))


def daily_trend(daily: DataFrame, region_codes: list[str] | None = None) -> DataFrame:
    """Daily average load of the chosen regions, for a trend chart."""
    rows = daily if region_codes is None else daily.where(
        F.col("region_code").isin(list(region_codes)))
    return (rows.select("region_code", "region_name", "day_utc", "avg_load_mw")
            .orderBy("region_code", "day_utc", "region_name"))


def hour_of_day_profile(usable: DataFrame) -> DataFrame:
    """Mean usable load per region and UTC hour of day, with the share of the
    region's daily mean, to show when each region peaks."""
    hour = (F.floor(F.unix_seconds("hour_utc") / 3600) % 24).cast("int")
    prof = (usable.groupBy("region_code", hour.alias("hour_of_day"))
            .agg(F.avg("demand_mwh").alias("avg_load_mw"), F.count(F.lit(1)).alias("hours")))
    overall = usable.groupBy("region_code").agg(F.avg("demand_mwh").alias("_mean"))
    return prof.join(overall, "region_code").select(
        "region_code", "hour_of_day", "avg_load_mw", "hours",
        round_half_up(F.col("avg_load_mw") / F.col("_mean"), 4).alias("relative_load"))


def load_factor_by_month(monthly: DataFrame) -> DataFrame:
    """Monthly load factor per region and name: average load over peak load,
    4 places, a measure of how flat demand is (1 means perfectly flat)."""
    return monthly.select("region_code", "region_name", "month_utc", "avg_load_mw",
                          "peak_load_mw",
                          round_half_up(F.try_divide(F.col("avg_load_mw"), F.col("peak_load_mw")), 4)
                          .alias("load_factor"))


def weekday_weekend_load(usable: DataFrame) -> DataFrame:
    """Average usable load on weekday and weekend hours (UTC calendar days)
    per region and UTC month, with the weekend-to-weekday ratio, 4 places."""
    weekend = F.dayofweek(utc_day("hour_utc")).isin(1, 7)
    load = F.col("demand_mwh")
    out = usable.groupBy("region_code", utc_month("hour_utc").alias("month_utc")).agg(
        F.avg(F.when(~weekend, load)).alias("avg_weekday_mw"),
        F.avg(F.when(weekend, load)).alias("avg_weekend_mw"),
        F.count_if(~weekend).alias("weekday_hours"),
        F.count_if(weekend).alias("weekend_hours"))
    return out.withColumn("weekend_ratio", round_half_up(
        F.try_divide(F.col("avg_weekend_mw"), F.col("avg_weekday_mw")), 4))
