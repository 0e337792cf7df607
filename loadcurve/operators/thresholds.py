"""How many hours other flag thresholds would mark, and for how long in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import SECONDS_PER_HOUR, epoch_seconds
from loadcurve.operators.clean import FLAG_DROP, FLAG_SPIKE

SPIKE_FACTORS = (2.0, 3.0, 5.0)
DROP_FACTORS = (0.1, 0.2, 0.4)


def flag_threshold_sweep(deduped: DataFrame, medians: DataFrame, spike_factors: tuple[float, ...] = SPIKE_FACTORS,
                         drop_factors: tuple[float, ...] = DROP_FACTORS) -> DataFrame:
    """Per region, flag and factor: hours marked, hours marked alone, and the longest run of marked hours.

    Single hours point to broken readings, long runs to real events.  All
    thresholds are tried in one pass.  Only marked hours are put in order, and a region
    has no more of them than its history has hours.
    """
    load, median = F.col("demand_mwh"), F.col("median_mwh")
    tried = [(FLAG_SPIKE, factor, load > factor * median) for factor in spike_factors]
    tried += [(FLAG_DROP, factor, load < factor * median) for factor in drop_factors]

    def named(flag: str, factor: float) -> F.Column:
        return F.struct(F.lit(flag).alias("quality_flag"), F.lit(float(factor)).alias("factor"))

    key = ["region_code", "quality_flag", "factor"]
    marks = F.array_compact(F.array(*(F.when(marked, named(flag, factor)) for flag, factor, marked in tried)))
    marked = (deduped.where(load > 0).join(medians, "region_code")
              .select("region_code", F.floor(epoch_seconds("hour_utc") / SECONDS_PER_HOUR).alias("hour"),
                      F.explode(marks).alias("mark")).select("region_code", "hour", "mark.*"))
    # Within a run, the hour and its position rise together, so their difference names the run.
    run = F.col("hour") - F.row_number().over(Window.partitionBy(*key).orderBy("hour"))
    runs = marked.withColumn("run", run).groupBy(*key, "run").agg(F.count(F.lit(1)).alias("length"))
    found = runs.groupBy(*key).agg(F.sum("length").alias("hours"), F.count_if(F.col("length") == 1).alias("isolated_hours"),
                                   F.max("length").alias("longest_run_hours"))
    every = deduped.select("region_code").distinct().select(
        "region_code", F.explode(F.array(*(named(flag, factor) for flag, factor, _ in tried))).alias("mark"))
    return every.select("region_code", "mark.*").join(found, key, "left").na.fill(0)
