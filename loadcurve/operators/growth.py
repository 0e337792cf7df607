"""Growth of average load: closed months, growth windows, rates and ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import days_in_month, round_half_up, utc_day
from loadcurve.operators.ranking import rank_desc
from loadcurve.session import materialize

TOTAL_KEY = "US48"
WINDOW_MONTHS = 12
CAGR_YEARS = 4

WINDOW_COLUMNS = ("region_code", "region_name", "avg_load_last_12_mw", "avg_load_prior_12_mw",
                  "avg_load_first_12_mw", "worst_month_completeness_last_12")
GROWTH_COLUMNS = (*WINDOW_COLUMNS, "is_national", "yoy_growth_pct", "cagr_4y_pct", "yoy_rank")


def as_of_date(as_of: dt.date | dt.datetime | str | Column | None) -> Column:
    """The as-of date as a column; None means today's UTC date."""
    if as_of is None:
        return utc_day(F.current_timestamp())
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def closed_months(monthly: DataFrame, as_of=None) -> DataFrame:
    """Months that ended before the month of ``as_of``: a partly fetched
    month never enters growth figures."""
    return monthly.where(F.col("month_utc") < F.trunc(as_of_date(as_of), "month"))


def month_bounds(closed: DataFrame) -> DataFrame:
    """One row: earliest and latest closed month over all regions."""
    return closed.agg(F.min("month_utc").alias("first_month"),
                      F.max("month_utc").alias("last_month"))


def tag_growth_windows(closed: DataFrame, bounds: DataFrame,
                       span: int = WINDOW_MONTHS) -> DataFrame:
    """Label each month last_12, prior_12 or neither, and whether it is in the
    first 12 months.  ``bounds`` has exactly one row, so the cross join is a
    broadcast of one row."""
    m, first, last = F.col("month_utc"), F.col("first_month"), F.col("last_month")
    return (closed.crossJoin(F.broadcast(bounds))
            .withColumn("yoy_window",
                        F.when(m > F.add_months(last, -span), F.lit("last_12"))
                        .when(m > F.add_months(last, -2 * span), F.lit("prior_12")))
            .withColumn("in_first_12", m < F.add_months(first, span)))


def _window_load(selected: Column) -> Column:
    energy = F.sum(F.when(selected, F.col("energy_mwh")))
    hours = F.sum(F.when(selected, F.col("hours_ok")))
    return F.try_divide(energy, hours)


def window_loads(tagged: DataFrame) -> DataFrame:
    """Hour-weighted average load per window (total energy / total usable
    hours, not a mean of monthly means) and the worst recent completeness."""
    last = F.col("yoy_window") == F.lit("last_12")
    prior = F.col("yoy_window") == F.lit("prior_12")
    return tagged.groupBy("region_code", "region_name").agg(
        _window_load(last).alias("avg_load_last_12_mw"),
        _window_load(prior).alias("avg_load_prior_12_mw"),
        _window_load(F.col("in_first_12")).alias("avg_load_first_12_mw"),
        F.min(F.when(last, F.col("completeness"))).alias("worst_month_completeness_last_12"))


def growth_windows(closed: DataFrame, span: int = WINDOW_MONTHS) -> DataFrame:
    return window_loads(tag_growth_windows(closed, month_bounds(closed), span))


def yoy_ratio() -> Column:
    return F.try_divide(F.col("avg_load_last_12_mw"), F.col("avg_load_prior_12_mw"))


def growth_rates(windows: DataFrame, total_key: str = TOTAL_KEY,
                 years: float = CAGR_YEARS) -> DataFrame:
    """Adds is_national, year-over-year growth and compound growth over a
    fixed number of years, both in percent to 2 places."""
    cagr_ratio = F.try_divide(F.col("avg_load_last_12_mw"), F.col("avg_load_first_12_mw"))
    return windows.select(
        *WINDOW_COLUMNS,
        (F.col("region_code") == F.lit(total_key)).alias("is_national"),
        round_half_up(F.lit(100.0) * (yoy_ratio() - 1), 2).alias("yoy_growth_pct"),
        round_half_up(F.lit(100.0) * (F.pow(cagr_ratio, F.lit(1.0 / years)) - 1), 2)
        .alias("cagr_4y_pct"))


def growth_rank(rates: DataFrame) -> DataFrame:
    """Rank by the unrounded last / prior ratio, highest first, with the
    national total ranked on its own; ties share a rank, NULL ratios last.

    Computed as a distributed rank (see ``ranking``), since the national
    flag splits the series into only two groups and a window over it would
    sort every series in one task.  The rates are stored first: a sum of
    fractions can differ in its last digit when it is computed again, and a
    row would then miss its own rank.
    """
    rates = materialize(rates.withColumn("_ratio", yoy_ratio()))
    ranked = rank_desc(rates, ["is_national"], "_ratio", out="yoy_rank")
    return ranked.select(*GROWTH_COLUMNS)


def build_growth(closed: DataFrame, total_key: str = TOTAL_KEY) -> DataFrame:
    return growth_rank(growth_rates(growth_windows(closed), total_key))


def growth_leaderboard(growth: DataFrame) -> DataFrame:
    """The headline answer: the national total first, then regions by rank."""
    return (growth.orderBy(F.col("is_national").desc(), "yoy_rank", "region_code", "region_name")
            .select("region_code", "region_name", "yoy_rank", "yoy_growth_pct", "cagr_4y_pct",
                    round_half_up("avg_load_last_12_mw", 0).alias("avg_load_last_12_mw"),
                    "worst_month_completeness_last_12"))


def _positioned(df: DataFrame, side: str, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(side).alias("side"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *[c for c in df.columns if not c.startswith("_")])


def growth_extremes(growth: DataFrame, k: int = 3) -> DataFrame:
    """The k fastest- and slowest-growing regions, national total excluded."""
    regions = (growth.where(~F.col("is_national") & F.col("yoy_growth_pct").isNotNull())
               .select("region_code", "region_name", "yoy_growth_pct", yoy_ratio().alias("_r")))
    code, name = F.col("region_code").asc(), F.col("region_name").asc()
    top = _positioned(regions, "top", [F.col("_r").desc(), code, name], k)
    bottom = _positioned(regions, "bottom", [F.col("_r").asc(), code, name], k)
    return top.unionByName(bottom)


def compare_to_total(growth: DataFrame) -> DataFrame:
    """Each region's growth against the national figure, in points.

    The national row is reduced to one value first (smallest rank, then
    name), so the cross join is with exactly one row.
    """
    total = growth.where(F.col("is_national")).agg(
        F.min_by("yoy_growth_pct", F.struct("yoy_rank", "region_name")).alias("total_yoy_pct"))
    regions = growth.where(~F.col("is_national"))
    return regions.crossJoin(F.broadcast(total)).select(
        "region_code", "region_name", "yoy_growth_pct", "total_yoy_pct",
        round_half_up(F.col("yoy_growth_pct") - F.col("total_yoy_pct"), 2).alias("gap_pts"))


def growth_with_derived_years(growth: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compound growth with the exponent taken from the history length:
    years = (whole months from the first to the last closed month - 11) / 12."""
    years = ((F.months_between("last_month", "first_month") - (WINDOW_MONTHS - 1))
             / 12.0).cast("double")
    ratio = F.try_divide(F.col("avg_load_last_12_mw"), F.col("avg_load_first_12_mw"))
    cagr = F.when(F.col("years") > 0, round_half_up(
        F.lit(100.0) * (F.pow(ratio, F.lit(1.0) / F.col("years")) - 1), 2))
    return (growth.crossJoin(F.broadcast(bounds.select(years.alias("years"))))
            .select("region_code", "region_name", "years", "yoy_growth_pct",
                    cagr.alias("cagr_pct")))


def incomplete_months(closed: DataFrame, min_completeness: float = 0.9) -> DataFrame:
    """Closed months in which a region's usable hours fall short.

    Names are summed per code and month, then every calendar month between a
    code's first and last closed month is considered, so a month with no
    usable hour at all is reported with 0 hours.
    """
    per_month = closed.groupBy("region_code", "month_utc").agg(
        F.sum("hours_ok").alias("_hours"))
    span = per_month.groupBy("region_code").agg(
        F.min("month_utc").alias("_first"), F.max("month_utc").alias("_last"))
    calendar = span.select(
        "region_code",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_utc"))
    hours = F.coalesce(F.col("_hours"), F.lit(0)).cast("long")
    completeness = round_half_up(hours / (days_in_month("month_utc") * 24), 4)
    return (calendar.join(per_month, ["region_code", "month_utc"], "left")
            .select("region_code", "month_utc", hours.alias("hours_ok"),
                    completeness.alias("completeness"))
            .where(F.col("completeness") < F.lit(min_completeness)))


def annual_load_growth(closed: DataFrame) -> DataFrame:
    """Hour-weighted average load per region and calendar year over closed
    months, with the change from the region's previous year in percent.

    Shows whether growth is recent or steady.  Names are summed per code; the
    window runs over one row per region and year.
    """
    yearly = (closed.groupBy("region_code", F.year("month_utc").alias("year"))
              .agg(F.sum("energy_mwh").alias("_energy"), F.sum("hours_ok").alias("hours_ok"),
                   F.countDistinct("month_utc").alias("months")))
    load = F.try_divide(F.col("_energy"), F.col("hours_ok"))
    prev = F.lag(load).over(Window.partitionBy("region_code").orderBy("year"))
    prev_year = F.lag("year").over(Window.partitionBy("region_code").orderBy("year"))
    change = F.when(prev_year == F.col("year") - 1,
                    round_half_up(F.lit(100.0) * (F.try_divide(load, prev) - 1), 2))
    return yearly.select("region_code", "year", "months", "hours_ok",
                         load.alias("avg_load_mw"), change.alias("change_pct"))


def baseload_growth(usable: DataFrame, bounds: DataFrame, min_hours: int = 20,
                    span: int = WINDOW_MONTHS) -> DataFrame:
    """Growth of the daily least load against that of the daily peak, per region.

    Load that runs round the clock, such as data centers, lifts the floor
    faster than the peak.  ``usable`` are hourly readings, ``bounds`` the
    closed months as from :func:`month_bounds`; both figures are means over
    the days of the last and the prior ``span`` months.
    """
    days = (usable.groupBy("region_code", utc_day("hour_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"), F.min("demand_mwh").alias("floor"),
                 F.max("demand_mwh").alias("peak"))
            .where(F.col("hours") >= min_hours)
            .withColumn("month_utc", F.trunc("day", "month")))
    last = F.col("last_month")
    tagged = days.crossJoin(F.broadcast(bounds)).where(F.col("month_utc") <= last).withColumn(
        "window", F.when(F.col("month_utc") > F.add_months(last, -span), "last_12")
        .when(F.col("month_utc") > F.add_months(last, -2 * span), "prior_12")).where("window IS NOT NULL")

    def over(window: str, value: Column) -> Column:
        return F.when(F.col("window") == window, value)

    windows = ("last_12", "prior_12")
    means = tagged.groupBy("region_code").agg(
        *(F.count(over(w, F.lit(1))).alias(f"days_{w}") for w in windows),
        *(F.avg(over(w, F.col(part))).alias(f"{part}_{w}_mw") for part in ("floor", "peak") for w in windows))
    for part in ("floor", "peak"):
        ratio = F.try_divide(F.col(f"{part}_last_12_mw"), F.col(f"{part}_prior_12_mw"))
        means = means.withColumn(f"{part}_growth_pct", 100 * (ratio - 1))
    return means.withColumn("gap_pts", F.col("floor_growth_pct") - F.col("peak_growth_pct"))
