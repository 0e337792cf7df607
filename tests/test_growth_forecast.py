import calendar
import datetime as dt
import random

from pyspark.sql import functions as F

from loadcurve.operators import growth

MONTHLY = ("region_code string, region_name string, month_utc date, energy_mwh double, "
           "avg_load_mw double, peak_load_mw double, hours_ok bigint, completeness double")


def _months(code, loads, years=(2020, 2021, 2022, 2023, 2024)):
    rows = []
    for year in years:
        for month in range(1, 13):
            hours = calendar.monthrange(year, month)[1] * 24
            load = loads[year]
            rows.append((code, code, dt.date(year, month, 1), float(load * hours), float(load),
                         float(load), hours, 1.0))
    return rows


def _growth_table(spark, extra=()):
    rows = (_months("US48", {2020: 400, 2021: 430, 2022: 430, 2023: 430, 2024: 458})
            + _months("A", {2020: 100, 2021: 110, 2022: 110, 2023: 110, 2024: 121})
            + _months("B", {2020: 200, 2021: 220, 2022: 220, 2023: 220, 2024: 242})
            + _months("C", {2020: 100, 2021: 100, 2022: 100, 2023: 100, 2024: 95})
            + [("A", "A", dt.date(2025, 1, 1), 1e12, 1e9, 1e9, 744, 1.0)] + list(extra))
    monthly = spark.createDataFrame(rows, MONTHLY)
    return growth.closed_months(monthly, dt.date(2025, 1, 15))


def test_growth_rates_and_ranks(spark):
    closed = _growth_table(spark)
    got = {r.region_code: r for r in growth.build_growth(closed).collect()}
    assert (got["US48"].yoy_growth_pct, got["US48"].cagr_4y_pct, got["US48"].yoy_rank) == (6.51, 3.44, 1)
    assert (got["A"].yoy_growth_pct, got["A"].cagr_4y_pct, got["A"].yoy_rank) == (10.0, 4.88, 1)
    assert got["B"].yoy_rank == 1
    assert (got["C"].yoy_growth_pct, got["C"].cagr_4y_pct, got["C"].yoy_rank) == (-5.0, -1.27, 3)
    assert got["US48"].is_national and not got["A"].is_national


def test_key_only_in_last_year_ranks_last(spark):
    late = _months("D", {2024: 50}, years=(2024,))
    closed = _growth_table(spark, late)
    got = {r.region_code: r for r in growth.build_growth(closed).collect()}
    assert got["D"].yoy_growth_pct is None and got["D"].yoy_rank == 4


def test_leaderboard_extremes_and_total(spark):
    g = growth.build_growth(_growth_table(spark))
    board = [r.region_code for r in growth.growth_leaderboard(g).collect()]
    assert board == ["US48", "A", "B", "C"]
    ext = [(r.side, r.position, r.region_code) for r in growth.growth_extremes(g, k=1).collect()]
    assert sorted(ext) == [("bottom", 1, "C"), ("top", 1, "A")]
    gaps = {r.region_code: r.gap_pts for r in growth.compare_to_total(g).collect()}
    assert gaps == {"A": 3.49, "B": 3.49, "C": -11.51}


def test_derived_years(spark):
    rows = (_months("A", {2022: 100, 2023: 110, 2024: 121}, years=(2022, 2023, 2024)))
    closed = growth.closed_months(spark.createDataFrame(rows, MONTHLY), dt.date(2025, 1, 15))
    g = growth.build_growth(closed)
    fixed = g.first().cagr_4y_pct
    derived = growth.growth_with_derived_years(g, growth.month_bounds(closed)).first()
    assert fixed == 4.88 and derived.years == 2.0 and derived.cagr_pct == 10.0


DAILY = ("region_code string, region_name string, day_utc date, avg_load_mw double, "
         "peak_load_mw double, hours_ok bigint")


def _days(spark, loads, start=dt.date(2024, 1, 1), code="R", hours=24):
    rows = [(code, code, start + dt.timedelta(days=i), float(v), float(v), hours)
            for i, v in loads]
    return spark.createDataFrame(rows, DAILY)


def test_fractional_loads_in_any_order_get_a_rank(spark):
    rng = random.Random(5)
    rows = [(f"R{i}", "n", dt.date(2023 + m // 12, m % 12 + 1, 1), rng.random() * 1000, rng.random(), 1.0, 700, 1.0)
            for i in range(60) for m in range(24)]
    months = spark.createDataFrame(rows, "region_code string, region_name string, month_utc date, energy_mwh double, "
                                   "avg_load_mw double, peak_load_mw double, hours_ok long, completeness double")
    ranks = [r.yoy_rank for r in growth.build_growth(months.orderBy(F.rand())).collect()]
    assert sorted(ranks) == list(range(1, 61))


def test_floor_and_peak_growth(spark):
    rows = [("R1", dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc), base + (10.0 if hour == 1 else 0.0))
            for year, base in ((2023, 10.0), (2024, 15.0)) for month in range(1, 13) for day in (1, 2) for hour in range(3)]
    usable = spark.createDataFrame(rows, "region_code string, hour_utc timestamp, demand_mwh double")
    bounds = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2024, 12, 1))], "first_month date, last_month date")
    row = growth.baseload_growth(usable, bounds, min_hours=3).first()
    assert (row.days_last_12, row.days_prior_12, row.floor_last_12_mw, row.peak_prior_12_mw) == (24, 24, 15.0, 20.0)
    assert (row.floor_growth_pct, row.peak_growth_pct, row.gap_pts) == (50.0, 25.0, 25.0)
    assert growth.baseload_growth(usable, bounds).count() == 0
