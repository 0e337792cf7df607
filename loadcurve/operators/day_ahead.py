"""The grid operators' own day-ahead forecasts, held against actual load and the naive forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.expressions import utc_day
from loadcurve.operators.clean import dedupe_latest, typed_readings
from loadcurve.operators.forecast import METHODS, MIN_HOURS

FORECAST_SERIES = "DF"


def day_ahead_forecast_score(bronze: DataFrame, usable: DataFrame, predictions: DataFrame,
                             min_hours: int = MIN_HOURS) -> DataFrame:
    """Per region: days scored, mean error in percent of each forecast, and whether the operator's is the best.

    An operator's day counts when at least ``min_hours`` of its hours have
    both a forecast and a usable reading, and when ``predictions`` has
    exactly one row for it, with all three naive forecasts.
    """
    forecasts = dedupe_latest(typed_readings(bronze, FORECAST_SERIES)).where("demand_mwh > 0 AND NOT isnan(demand_mwh)")
    hours = usable.select("region_code", "hour_utc", F.col("demand_mwh").alias("actual")).join(
        forecasts.select("region_code", "hour_utc", F.col("demand_mwh").alias("operator")), ["region_code", "hour_utc"])
    days = hours.groupBy("region_code", utc_day("hour_utc").alias("day_utc")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("actual").alias("actual"), F.avg("operator").alias("operator")).where(
        F.col("hours") >= min_hours)
    naive = list(METHODS.values())
    single = predictions.groupBy("region_code", "day_utc").agg(
        F.count(F.lit(1)).alias("rows"), F.first("avg_load_mw").alias("load"),
        *(F.first(column).alias(column) for column in naive)).where("rows = 1").dropna(subset=naive)

    def error(column: str, load: str) -> Column:
        return 100 * F.avg(F.abs(F.col(column) - F.col(load)) / F.col(load))

    scores = days.join(single, ["region_code", "day_utc"]).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("days_scored"), error("operator", "actual").alias("operator_mape_pct"),
        *(error(column, "load").alias(f"{method}_mape_pct") for method, column in METHODS.items()))
    return scores.withColumn("beats_all", F.col("operator_mape_pct") < F.least(
        *(F.col(f"{method}_mape_pct") for method in METHODS)))
