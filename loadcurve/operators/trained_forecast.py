"""A next-day forecast trained on the past, to be held against the naive ones.

A day's load is forecast as its level, the mean load of the seven days before,
times a factor.  The factor's logarithm is a weighted sum of the weekday and
of how far the loads of a few earlier days lay from that level.  The weights
are least squares: Spark sums the products of all pairs of inputs by region,
and each region's small system of equations is solved on its own.  Regions
with little history lean on the weights of all regions together.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.operators.forecast import EVAL_DAYS, METHODS, evaluation_window, lag_baselines
from loadcurve.session import materialize

LAG_DAYS = (1, 2, 3, 7, 14)
# Logarithms beyond this are taken as outliers and cut to it.
MOST_CHANGE = 0.5
# Average days of all regions that count along with a region's own.
COMMON_DAYS = 30


def _change(load: Column, level: Column) -> Column:
    """How far a load lies from the level, as a logarithm; 0 where it is missing."""
    change = F.coalesce(F.log(load / level), F.lit(0.0))
    return F.greatest(F.lit(-MOST_CHANGE), F.least(F.lit(MOST_CHANGE), change))


def daily_inputs(eligible: DataFrame) -> DataFrame:
    """``(region_code, day_utc, load, level, inputs)`` for each region and day, all names together.

    The level and the inputs use the calendar and loads of earlier days only.
    A region's first day has no level.
    """
    loads = eligible.groupBy("region_code", "day_utc").agg(F.avg("avg_load_mw").alias("load"))
    days = Window.partitionBy("region_code").orderBy(F.unix_date("day_utc"))
    week = F.avg("load").over(days.rangeBetween(-7, -1))
    # After a longer gap, the last load known is the level.
    newest = F.last("load").over(days.rangeBetween(Window.unboundedPreceding, -1))
    rows = loads.select("*", F.coalesce(week, newest).alias("level"),
                        *(F.avg("load").over(days.rangeBetween(-lag, -lag)).alias(f"_lag{lag}") for lag in LAG_DAYS))
    weekday = F.weekday("day_utc")
    return rows.select("region_code", "day_utc", "load", "level", F.array(
        F.lit(1.0), *(_change(F.col(f"_lag{lag}"), F.col("level")) for lag in LAG_DAYS),
        *((weekday == day).cast("double") for day in range(6))).alias("inputs"))


def region_weights(training: DataFrame) -> tuple[DataFrame, list[float]]:
    """``(region_code, weights)`` that fit the changes of the training days best, and the weights of all regions."""
    size = 1 + len(LAG_DAYS) + 6
    rows = training.where("level > 0 AND load > 0").withColumn("change", _change(F.col("load"), F.col("level")))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = F.col("inputs")
    sums = rows.groupBy("region_code").agg(
        *(F.sum(value[i] * value[j]).alias(f"p{i}_{j}") for i, j in pairs),
        *(F.sum(value[i] * F.col("change")).alias(f"t{i}") for i in range(size)))
    names = [*(f"p{i}_{j}" for i, j in pairs), *(f"t{i}" for i in range(size))]
    regions = materialize(sums.select("region_code", F.array(*names).alias("sums")))
    whole = regions.agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(len(names))))).first()[0]

    def equations(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        products = np.zeros((size, size))
        for (i, j), total in zip(pairs, totals):
            products[i, j] = products[j, i] = total
        return products, totals[len(pairs):]

    shared, targets = equations(np.array(whole, float)) if whole[0] else (np.zeros((size, size)), np.zeros(size))
    # The first input is always 1, so its sum of squares counts the days.
    shared, targets = shared / max(shared[0, 0], 1), targets / max(shared[0, 0], 1)
    least = 1e-6 * np.eye(size)
    common = np.linalg.solve(shared + least, targets)

    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series) -> pd.Series:
        weights = []
        for totals in sums:
            products, targets = equations(np.asarray(totals, float))
            lean = COMMON_DAYS * (shared + least)
            weights.append(np.linalg.solve(products + lean, targets + lean @ common))
        return pd.Series(weights)

    return regions.select("region_code", solved("sums").alias("weights")), common.tolist()


def trained_forecast(eligible: DataFrame, eval_days: int = EVAL_DAYS) -> DataFrame:
    """The model's and the naive forecasts of each row in the scoring window.

    Rows without a positive load or without one of the three naive forecasts
    are left out.  The model learns from the days before the window only.
    Regions without such days use the weights of all regions.
    """
    eligible = materialize(eligible)
    window = evaluation_window(lag_baselines(eligible), eval_days).where("avg_load_mw > 0").dropna(
        subset=list(METHODS.values()))
    days = materialize(daily_inputs(eligible))
    newest = days.agg(F.max("day_utc").alias("newest"))
    training = days.crossJoin(F.broadcast(newest)).where(F.col("day_utc") <= F.date_sub("newest", eval_days))
    weights, common = region_weights(training)
    fitted = days.join(weights, "region_code", "left")
    weight = F.coalesce("weights", F.array(*map(F.lit, common)))
    change = reduce(add, (weight[i] * F.col("inputs")[i] for i in range(len(common))))
    forecasts = fitted.select("region_code", "day_utc", (F.col("level") * F.exp(change)).alias("prediction_mw"))
    return window.join(forecasts, ["region_code", "day_utc"]).where("prediction_mw IS NOT NULL").select(
        "region_code", "region_name", "day_utc", F.col("avg_load_mw").alias("actual_mw"), "prediction_mw", *METHODS.values())


def trained_forecast_scores(forecasts: DataFrame) -> DataFrame:
    """Mean error in percent of the model and of each naive forecast by region, on the same rows."""
    def error(column: str) -> Column:
        return 100 * F.avg(F.abs(F.col(column) - F.col("actual_mw")) / F.col("actual_mw"))

    scores = forecasts.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("days_scored"), error("prediction_mw").alias("model_mape_pct"),
        *(error(column).alias(f"{method}_mape_pct") for method, column in METHODS.items()))
    best = F.least(*(F.col(f"{method}_mape_pct") for method in METHODS))
    return scores.withColumn("beats_all", F.col("model_mape_pct") < best)
