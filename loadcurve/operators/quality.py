"""Data-quality reports over bronze and silver.

Every report is a grouped aggregate (partial aggregation before the shuffle),
a join of such aggregates, or joins on (region, hour); none gathers a
region's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    period_hour_unchecked,
    round_half_up,
    utc_month,
    valid_period,
    whole_hours_between,
)
from loadcurve.operators.clean import (
    BRONZE_COLUMNS,
    DEMAND_SERIES,
    FLAG_DROP,
    FLAG_MISSING,
    FLAG_NON_POSITIVE,
    FLAG_OK,
    FLAG_SPIKE,
    invalid_period_rows,
    series_rows,
)
from loadcurve.session import materialize


def _placed_rows(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Series rows with a region code and a valid period, hour attached."""
    return (series_rows(bronze, series)
            .where(F.col("respondent").isNotNull() & valid_period("period"))
            .withColumn("_hour", period_hour_unchecked("period")))


def hourly_coverage(silver: DataFrame) -> DataFrame:
    """Per region: first and last hour, expected, present and ok hours.

    Expected counts every whole hour from the first to the last, so hours
    that never arrived show up; gaps before the first or after the last hour
    are not counted.
    """
    first, last = F.min("hour_utc"), F.max("hour_utc")
    return silver.groupBy("region_code").agg(
        first.alias("first_hour_utc"),
        last.alias("last_hour_utc"),
        (((epoch_seconds(last) - epoch_seconds(first)) / SECONDS_PER_HOUR).cast("long") + 1)
        .alias("hours_expected"),
        F.count(F.lit(1)).alias("hours_present"),
        F.count_if(F.col("quality_flag") == F.lit(FLAG_OK)).alias("hours_ok"))


def coverage_report(coverage: DataFrame) -> DataFrame:
    """Adds missing hours and the share of expected hours that are usable
    (ok / expected, in percent, 2 places), worst first."""
    return (coverage
            .withColumns({
                "hours_missing": F.col("hours_expected") - F.col("hours_present"),
                "pct_usable": round_half_up(
                    F.lit(100.0) * F.col("hours_ok") / F.col("hours_expected"), 2)})
            .orderBy(F.col("pct_usable").asc_nulls_first(), "region_code"))


def flag_counts(silver: DataFrame) -> DataFrame:
    """Silver hours per region and quality flag; absent pairs have no row."""
    return (silver.groupBy("region_code", "quality_flag")
            .agg(F.count(F.lit(1)).alias("hours"))
            .orderBy("region_code", "quality_flag"))


def flagged_sample(silver: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows not flagged ok, by region and hour."""
    return (silver.where(F.col("quality_flag") != F.lit(FLAG_OK))
            .select("region_code", "hour_utc", "demand_mwh", "demand_raw", "quality_flag")
            .orderBy("region_code", "hour_utc")
            .limit(n))


def cleaning_audit(bronze: DataFrame, silver: DataFrame,
                   series: str = DEMAND_SERIES) -> DataFrame:
    """One row: what cleaning removed.

    Bronze rows of the series (repeats included), rows set aside (invalid
    period or no region code), silver rows, duplicates removed (the rest) and
    silver rows whose raw text did not read as a number.
    """
    b = series_rows(bronze, series).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~valid_period("period") | F.col("respondent").isNull())
        .alias("quarantined_rows"))
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("demand_raw").isNotNull() & F.col("demand_mwh").isNull())
        .alias("non_numeric_values"))
    return b.crossJoin(s).select(
        "bronze_rows", "quarantined_rows", "silver_rows",
        (F.col("bronze_rows") - F.col("quarantined_rows") - F.col("silver_rows"))
        .alias("duplicates_removed"),
        "non_numeric_values")


def missing_hour_ranges(hours: DataFrame) -> DataFrame:
    """Each run of consecutive hours that never arrived inside a region's span.

    ``hours`` has ``region_code`` and ``hour_utc``; repeated hours do no harm,
    and every quality flag counts as present.  A gap lies between an hour
    and the next one present.  The window sorts the distinct hours of one
    region, at most 8,784 a year.  Leading and trailing gaps are never
    reported.
    """
    hour = (epoch_seconds("hour_utc") / SECONDS_PER_HOUR).cast("long").alias("_h")
    present = hours.select("region_code", hour).distinct()
    following = F.lead("_h").over(Window.partitionBy("region_code").orderBy("_h"))
    gaps = present.withColumn("_next", following).where(F.col("_next") - F.col("_h") > 1)
    return gaps.select(
        "region_code",
        F.timestamp_seconds((F.col("_h") + 1) * SECONDS_PER_HOUR).alias("gap_start"),
        F.timestamp_seconds((F.col("_next") - 1) * SECONDS_PER_HOUR).alias("gap_end"),
        (F.col("_next") - F.col("_h") - 1).alias("hours"))


def region_quality_scorecard(bronze: DataFrame, silver: DataFrame, coverage: DataFrame,
                             series: str = DEMAND_SERIES) -> DataFrame:
    """One row per silver region joining landing, dedup, flag and coverage figures."""
    landed = (series_rows(bronze, series)
              .where(F.col("respondent").isNotNull())
              .groupBy(F.col("respondent").alias("region_code"))
              .agg(F.count(F.lit(1)).alias("bronze_rows"),
                   F.count_if(~valid_period("period")).alias("invalid_periods")))
    flag = F.col("quality_flag")
    flags = silver.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("demand_raw").isNotNull() & F.col("demand_mwh").isNull())
        .alias("non_numeric"),
        F.count_if(flag == F.lit(FLAG_OK)).alias("hours_ok"),
        F.count_if(flag == F.lit(FLAG_MISSING)).alias("hours_missing_value"),
        F.count_if(flag == F.lit(FLAG_NON_POSITIVE)).alias("hours_non_positive"),
        F.count_if(flag == F.lit(FLAG_SPIKE)).alias("hours_spike"),
        F.count_if(flag == F.lit(FLAG_DROP)).alias("hours_drop"))
    cov = coverage.select("region_code", "hours_expected", "hours_ok")
    out = (flags.join(landed, "region_code", "left")
           .join(cov.withColumnRenamed("hours_ok", "_cov_ok"), "region_code", "left"))
    return out.select(
        "region_code",
        F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
        F.coalesce("invalid_periods", F.lit(0)).cast("long").alias("invalid_periods"),
        "silver_rows",
        (F.coalesce("bronze_rows", F.lit(0)) - F.coalesce("invalid_periods", F.lit(0))
         - F.col("silver_rows")).cast("long").alias("duplicates_removed"),
        "non_numeric", "hours_ok", "hours_missing_value", "hours_non_positive",
        "hours_spike", "hours_drop", "hours_expected",
        round_half_up(F.lit(100.0) * F.col("hours_ok") / F.col("hours_expected"), 2)
        .alias("pct_usable"))


def duplicate_deliveries(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Per region: rows, distinct hours, repeated rows, exact repeats and
    hours delivered with two or more different value texts (NULL is a value).

    Rows of an hour are compared by a 64-bit hash, so little of them is
    shuffled, and only once, by region and month.  One sort then serves both
    the equal rows and the hours.
    """
    # A hash passes over nulls, so it also takes in which columns are null.
    nulls = F.concat(*(F.col(c).isNull().cast("string") for c in BRONZE_COLUMNS))
    hashed = _placed_rows(bronze, series).select(
        "respondent", "_hour", utc_month("_hour").alias("_month"), F.xxhash64(*BRONZE_COLUMNS, nulls).alias("_row"), "value")
    per_row = (hashed.repartition("respondent", "_month").groupBy("respondent", "_month", "_hour", "_row")
               .agg(F.count(F.lit(1)).alias("_rows"), F.max("value").alias("value")))
    differ = (F.min("value") != F.max("value")) | (F.count("value").between(1, F.count(F.lit(1)) - 1))
    per_hour = per_row.groupBy("respondent", "_month", "_hour").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(differ, F.lit(False)).alias("_conflict"))
    rows, hours = F.sum("_rows"), F.count(F.lit(1))
    return per_hour.groupBy(F.col("respondent").alias("region_code")).agg(
        rows.cast("long").alias("rows"), hours.alias("hours"),
        (rows - hours).cast("long").alias("duplicate_rows"),
        (rows - F.sum("_distinct")).cast("long").alias("exact_repeats"),
        F.count_if("_conflict").alias("conflicting_hours"))


def region_name_changes(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """(code, name) pairs of codes reported under two or more names.

    Names compare exactly and NULL counts as a name.  The per-pair table has
    one row per name, so the count of names per code is a small second pass.
    """
    pairs = (_placed_rows(bronze, series)
             .groupBy("respondent", "respondent_name")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.min("_hour").alias("first_hour_utc"),
                  F.max("_hour").alias("last_hour_utc")))
    names = pairs.groupBy("respondent").agg(F.count(F.lit(1)).alias("_names"))
    return (pairs.join(names.where(F.col("_names") >= 2), "respondent", "left_semi")
            .select(F.col("respondent").alias("region_code"),
                    F.col("respondent_name").alias("region_name"),
                    "rows", "first_hour_utc", "last_hour_utc"))


def ingest_lag_profile(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Per region: how late readings arrive and how many hours came again
    (two or more load times) or first arrived after the region's first load."""
    placed = _placed_rows(bronze, series).withColumn(
        "_lag", whole_hours_between("_hour", "_ingested_at").cast("long"))
    per_load = (placed.groupBy("respondent", "_hour", "_ingested_at")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.min("_lag").alias("_min_lag"), F.max("_lag").alias("_max_lag")))
    # Read twice below, so it is stored: one row per region and hour.
    per_hour = materialize(per_load.groupBy("respondent", "_hour").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_loads"),
        F.min("_ingested_at").alias("_first_load"),
        F.min("_min_lag").alias("_min_lag"),
        F.max("_max_lag").alias("_max_lag")))
    region_first = per_hour.groupBy("respondent").agg(F.min("_first_load").alias("_region_first"))
    joined = per_hour.join(region_first, "respondent")
    return joined.groupBy(F.col("respondent").alias("region_code")).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
        F.min("_min_lag").alias("min_lag_hours"),
        F.max("_max_lag").alias("max_lag_hours"),
        F.count_if(F.col("_loads") >= 2).alias("hours_redelivered"),
        F.count_if(F.col("_first_load") > F.col("_region_first")).alias("hours_late"))


__all__ = [
    "cleaning_audit",
    "coverage_report",
    "duplicate_deliveries",
    "flag_counts",
    "flagged_sample",
    "hourly_coverage",
    "ingest_lag_profile",
    "invalid_period_rows",
    "missing_hour_ranges",
    "region_name_changes",
    "region_quality_scorecard",
]
