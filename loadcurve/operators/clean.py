"""Bronze to silver: type, quarantine, deduplicate and quality-flag readings.

Silver holds one row per region and UTC hour.  Bad values are labelled with a
quality flag and kept; only rows that cannot be placed in time (a missing or
invalid period, or no region code) are set aside.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import parse_number, period_hour_unchecked, utc_month, valid_period
from loadcurve.session import materialize, store

DEMAND_SERIES = "D"

# Quality flags, first match wins.
FLAG_MISSING = "missing"
FLAG_NON_POSITIVE = "non_positive"
FLAG_SPIKE = "spike"
FLAG_DROP = "drop"
FLAG_OK = "ok"
FLAGS = (FLAG_OK, FLAG_MISSING, FLAG_NON_POSITIVE, FLAG_SPIKE, FLAG_DROP)

# Reference level multiples that mark a spike (above) or a drop (below).
SPIKE_FACTOR = 3.0
DROP_FACTOR = 0.2

BRONZE_COLUMNS = ("period", "respondent", "respondent_name", "type", "type_name",
                  "value", "value_units", "_rescued_data", "_source_file", "_ingested_at")

TYPED_COLUMNS = ("region_code", "region_name", "hour_utc", "demand_mwh", "demand_raw",
                 "units", "_source_file", "_ingested_at")

SILVER_COLUMNS = ("region_code", "region_name", "hour_utc", "demand_mwh", "demand_raw",
                  "units", "quality_flag", "_source_file", "_ingested_at")

# What rollups, forecasts and counts read of silver: all but a delivery's own texts.
READING_COLUMNS = ("region_code", "region_name", "hour_utc", "demand_mwh", "quality_flag")


def series_rows(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Bronze rows of one series type, compared exactly."""
    return bronze.where(F.col("type") == F.lit(series))


def invalid_period_rows(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Rows of the series whose period is missing or not a real UTC hour.

    These would fail the hour parse, or all land on one NULL hour and be
    merged by deduplication, so they are set aside unchanged instead.
    """
    return series_rows(bronze, series).where(~valid_period("period")).select(*BRONZE_COLUMNS)


def typed_readings(bronze: DataFrame, series: str = DEMAND_SERIES) -> DataFrame:
    """Rows of the series with a region code and a valid hour, typed.

    ``hour_utc`` is the period as a UTC instant and ``demand_mwh`` the value
    read as a number (NULL when it is not one); the raw text is kept.
    """
    return (series_rows(bronze, series)
            .where(F.col("respondent").isNotNull() & valid_period("period"))
            .select(F.col("respondent").alias("region_code"),
                    F.col("respondent_name").alias("region_name"),
                    period_hour_unchecked("period").alias("hour_utc"),
                    parse_number("value").alias("demand_mwh"),
                    F.col("value").alias("demand_raw"),
                    F.col("value_units").alias("units"),
                    "_source_file", "_ingested_at"))


# The order in which one delivery of an hour beats another: latest load time
# first, then the greatest source path, raw value text and region name.
# Strings compare by code point and NULL is lowest; the units text settles any
# remaining tie so the choice is deterministic.
DELIVERY_ORDER = ("_ingested_at", "_source_file", "demand_raw", "region_name", "units")


def delivery_order(prefix: str = "") -> Column:
    """Struct column whose ordering is the delivery order."""
    return F.struct(*(F.col(prefix + c).alias(c) for c in DELIVERY_ORDER))


def winning_delivery(columns: Iterable[str]) -> Column:
    """The ``columns`` of the delivery that beats the others of its hour, as a struct."""
    rest = (c for c in columns if c not in DELIVERY_ORDER)
    return F.struct(*(F.col(c) for c in (*DELIVERY_ORDER, *rest)))


def by_hour(rows: DataFrame, key: str = "region_code", time: str = "hour_utc") -> GroupedData:
    """``rows`` grouped by region and hour, also by month, which adds the column ``_month``.

    Nearly all hours come once, so combining rows before the shuffle saves
    nothing.  They are dealt out by region and month first and then grouped in
    place.  A region's month fits any task, and what is worked out later by
    region and day or month hardly needs another shuffle.
    """
    months = rows.withColumn("_month", utc_month(time))
    return months.repartition(key, "_month").groupBy(key, "_month", time)


def dedupe_latest(typed: DataFrame, key: str = "region_code", time: str = "hour_utc") -> DataFrame:
    """Keep the winning delivery of each (region, hour), as a grouped ``max`` in delivery order."""
    carried = [c for c in typed.columns if c not in (key, time)]
    out = by_hour(typed, key, time).agg(F.max(winning_delivery(carried)).alias("_w"))
    unpacked = out.select(key, time, *(F.col(f"_w.{c}").alias(c) for c in carried))
    return unpacked.select(*typed.columns)


def _select_position(counted: DataFrame, key: str, value: str) -> DataFrame:
    """From (key, value, _c, _pos) rows with distinct values per key, the
    value whose running count first reaches ``_pos``.  The running sum is a
    window over one row per distinct value of the key's bracket."""
    order = Window.partitionBy(key).orderBy(F.col(value).asc())
    running = counted.withColumn("_cum", F.sum("_c").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    hit = (F.col("_cum") >= F.col("_pos")) & (F.col("_cum") - F.col("_c") < F.col("_pos"))
    return running.where(hit).select(key, F.col(value).alias("median_mwh"))


def positive_median(deduped: DataFrame, exact: bool = True, accuracy: int = 10000,
                    key: str = "region_code", value: str = "demand_mwh",
                    margin: float | None = None) -> DataFrame:
    """Median of the values above 0 per key: the reference level for flags.

    With ``exact=False`` this is ``percentile_approx``, whose answer is an
    actual value within ``n / accuracy`` positions of the median.

    With ``exact=True`` it is the lower median, the value at ascending
    position ceil(n / 2), found without sorting a whole key in one task.  The
    sketch brackets the median between two values a few ten-thousandths of
    the key apart; one grouped pass then counts the values below the bracket
    and each distinct value inside it (so heavy ties collapse to one row);
    a running count over those few rows finds the median.  Brackets, one for
    each key, are sent to the values, which stay in place.  The grouped
    counts are written once, as they feed both the check and the pick.  A
    key whose bracket misses the median (the sketch is off its bound) is
    counted by distinct value over all its values instead; that branch is
    only planned when such a key exists.  ``margin`` is the bracket's
    half-width in quantile terms (default twice the sketch's error).
    Not-a-number counts as positive and above every number.
    """
    positives = deduped.where(F.col(value) > 0).select(key, value)
    if not exact:
        return positives.groupBy(key).agg(
            F.percentile_approx(value, 0.5, accuracy).alias("median_mwh"))
    margin = 2.0 / accuracy if margin is None else margin
    sketch = positives.groupBy(key).agg(
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("_q"))
    v = F.col(value)
    lo, hi = F.col("_q")[0], F.col("_q")[1]
    side = F.when(v < lo, F.lit(-1)).when(v > hi, F.lit(1)).otherwise(F.lit(0))
    grouped = materialize(positives.join(F.broadcast(sketch), key)
                          .groupBy(key, side.alias("_side"), F.when(side == 0, v).alias(value))
                          .agg(F.count(F.lit(1)).alias("_c")))
    totals = grouped.groupBy(key).agg(
        F.sum("_c").alias("_n"),
        F.sum(F.when(F.col("_side") == -1, F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_side") == 0, F.col("_c")).otherwise(0)).alias("_inside"))
    target = F.ceil(F.col("_n") / 2)
    plan = totals.select(
        key, ((F.col("_below") < target) & (target <= F.col("_below") + F.col("_inside")))
        .alias("_held"), (target - F.col("_below")).alias("_pos"), target.alias("_target"))
    inside = (grouped.where(F.col("_side") == 0)
              .join(plan.where(F.col("_held")), key)
              .select(key, value, "_c", "_pos"))
    found = _select_position(inside, key, value)
    missed = plan.where(~F.col("_held")).select(key, F.col("_target").alias("_pos"))
    if missed.isEmpty():
        return found
    whole = (positives.join(missed, key)
             .groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"), F.first("_pos").alias("_pos")))
    return found.unionByName(_select_position(whole, key, value))


def quality_flag(value: Column, median: Column, spike: float = SPIKE_FACTOR,
                 drop: float = DROP_FACTOR) -> Column:
    """First match: NULL missing; <= 0 non_positive; > spike x median spike;
    < drop x median drop; else ok.  Thresholds are strict."""
    return (F.when(value.isNull(), F.lit(FLAG_MISSING))
            .when(value <= 0, F.lit(FLAG_NON_POSITIVE))
            .when(value > F.lit(spike) * median, F.lit(FLAG_SPIKE))
            .when(value < F.lit(drop) * median, F.lit(FLAG_DROP))
            .otherwise(F.lit(FLAG_OK)))


def region_changes(readings: DataFrame, label: str) -> DataFrame:
    """``(region_code, median_mwh, changed)``: each region's positive median and what it changes.

    ``readings`` are deduplicated, with the ``quality_flag`` they have had so
    far, null for new ones.  ``changed`` holds the ``label`` of readings that
    get another flag now.  All values are shuffled once and sorted by region,
    which any task can do with one value an hour; so this suits some regions
    of a large table, and ``positive_median`` the whole.
    """
    region, value = Window.partitionBy("region_code"), F.col("demand_mwh")
    # Nulls sort first, and values up to 0 before those that count.
    placed = readings.select("region_code", "demand_mwh", "quality_flag", label,
                             F.row_number().over(region.orderBy("demand_mwh")).alias("_pos"),
                             F.count_if(value > 0).over(region).alias("_n"), F.count(F.lit(1)).over(region).alias("_all"))
    middle = F.col("_pos") == F.col("_all") - F.col("_n") + F.ceil(F.col("_n") / 2)
    known = placed.withColumn("median_mwh", F.max(F.when(middle & (F.col("_n") > 0), value)).over(region))
    moved = quality_flag(value, F.col("median_mwh")) != F.col("quality_flag")
    return known.groupBy("region_code").agg(F.first("median_mwh").alias("median_mwh"),
                                            F.collect_set(F.when(moved, F.col(label))).alias("changed"))


def flag_quality(deduped: DataFrame, medians: DataFrame, spike: float = SPIKE_FACTOR,
                 drop: float = DROP_FACTOR, key: str = "region_code") -> DataFrame:
    """Attach each key's median (left join: a key without one keeps its rows)
    and label every row.  Removes no rows.  There is one median for each key,
    so the medians go to the readings and no reading is shuffled.  Columns
    of silver that ``deduped`` lacks are left out."""
    joined = deduped.join(F.broadcast(medians), key, "left")
    flag = quality_flag(F.col("demand_mwh"), F.col("median_mwh"), spike, drop)
    return joined.withColumn("quality_flag", flag).select(
        *(c for c in SILVER_COLUMNS if c == "quality_flag" or c in deduped.columns))


def build_silver(bronze: DataFrame, series: str = DEMAND_SERIES, spike: float = SPIKE_FACTOR,
                 drop: float = DROP_FACTOR, exact_median: bool = True,
                 columns: Iterable[str] = SILVER_COLUMNS) -> DataFrame:
    """Typed, deduplicated, flagged readings: one row per region and hour.

    The deduplicated readings feed the median passes and the flagged output,
    so they are stored once instead of being recomputed from bronze by each
    consumer.  Only ``columns`` are stored and returned; they include the
    region, the value and the flag.
    """
    kept = [c for c in TYPED_COLUMNS if c in set(columns)]
    deduped = store(dedupe_latest(typed_readings(bronze, series)).select(*kept))
    medians = positive_median(deduped, exact=exact_median)
    return flag_quality(deduped, medians, spike, drop)


def usable_readings(silver: DataFrame) -> DataFrame:
    """Silver rows flagged ok: the input of the daily and monthly rollups."""
    return silver.where(F.col("quality_flag") == F.lit(FLAG_OK))
