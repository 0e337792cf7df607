import math
import random

import pytest
from pyspark.sql import functions as F

from builders import T0, T1, bronze, dirty_day, reading
from loadcurve.operators import clean, quality, restatement, rollup
from loadcurve.session import store


def _flags(silver):
    return {r.hour_utc.hour: (r.demand_mwh, r.quality_flag) for r in silver.collect()}


def test_dirty_day_flags(spark):
    silver = clean.build_silver(dirty_day(spark))
    flags = _flags(silver)
    assert len(flags) == 11
    assert flags[1] == (110.0, "ok")
    assert [flags[h][1] for h in (0, 2, 3, 4, 5, 6, 8, 9, 10, 11)] == [
        "ok", "ok", "missing", "missing", "non_positive", "non_positive",
        "ok", "spike", "ok", "drop"]


def test_dirty_day_audits(spark):
    b = dirty_day(spark)
    silver = clean.build_silver(b)
    audit = quality.cleaning_audit(b, silver).first()
    assert (audit.bronze_rows, audit.quarantined_rows, audit.silver_rows,
            audit.duplicates_removed, audit.non_numeric_values) == (12, 0, 11, 1, 1)
    cov = quality.coverage_report(quality.hourly_coverage(silver)).first()
    assert (cov.hours_expected, cov.hours_present, cov.hours_ok, cov.hours_missing) == (12, 11, 5, 1)
    assert cov.pct_usable == 41.67
    gaps = quality.missing_hour_ranges(silver).collect()
    assert [(g.gap_start.hour, g.gap_end.hour, g.hours) for g in gaps] == [(7, 7, 1)]
    usable = clean.usable_readings(silver)
    day = rollup.daily_rollup(usable).first()
    assert (day.avg_load_mw, day.peak_load_mw, day.hours_ok) == (124.0, 300.0, 5)
    month = rollup.monthly_rollup(usable).first()
    assert (month.energy_mwh, month.completeness) == (620.0, 0.0072)


def test_dedup_ties_and_order(spark):
    rows = [reading("2024-02-01T00", "5"), reading("2024-02-01T00", "7"),
            reading("2024-02-01T00", "9", source="file:/landing/run_0/region_demand_R1.json"),
            reading("2024-02-01T01", None), reading("2024-02-01T01", "3")]
    got = _flags(clean.build_silver(bronze(spark, rows)))
    assert got[0][0] == 7.0
    assert got[1][0] == 3.0


def test_invalid_periods_are_quarantined(spark):
    rows = [reading("2024-02-30T04", "5"), reading("2024-03-10T24", "5"),
            reading(None, "5"), reading("2024-02-01T00", "5"),
            reading("2024-02-01T00", "6", region=None)]
    b = bronze(spark, rows)
    assert clean.invalid_period_rows(b).count() == 3
    assert clean.build_silver(b).count() == 1
    audit = quality.cleaning_audit(b, clean.build_silver(b)).first()
    assert audit.quarantined_rows == 4 and audit.duplicates_removed == 0


def test_nan_is_a_spike_and_region_without_positive_keeps_rows(spark):
    rows = [reading("2024-02-01T00", "100"), reading("2024-02-01T01", "NaN"),
            reading("2024-02-01T00", "0", region="R2"),
            reading("2024-02-01T01", "-1", region="R2")]
    silver = clean.build_silver(bronze(spark, rows))
    by = {(r.region_code, r.hour_utc.hour): r.quality_flag for r in silver.collect()}
    assert by[("R1", 1)] == "spike"
    assert by[("R2", 0)] == "non_positive" and by[("R2", 1)] == "non_positive"


def _lower_median(values):
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    return ordered[math.ceil(len(ordered) / 2) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    expected = {}
    for k in range(4):
        n = rng.randint(1, 3000)
        vals = [float(rng.choice([rng.randint(1, 50), rng.randint(1, 10 ** 6)])) for _ in range(n)]
        if k == 3:
            vals += [float("nan")] * rng.randint(1, 5)
        expected[f"K{k}"] = _lower_median(vals)
        rows += [(f"K{k}", i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "region_code string, i long, demand_mwh double")
    got = {r.region_code: r.median_mwh for r in clean.positive_median(df, accuracy=100).collect()}
    for key, value in expected.items():
        assert (math.isnan(got[key]) and math.isnan(value)) or got[key] == value, key


def test_missed_bracket_falls_back_to_all_values(spark):
    rng = random.Random(11)
    vals = [float(rng.randint(1, 300)) for _ in range(999)] + [float("nan")]
    df = spark.createDataFrame([("K", v) for v in vals] + [("J", 5.0)],
                               "region_code string, demand_mwh double")
    got = {r.region_code: r.median_mwh
           for r in clean.positive_median(df, margin=-0.3).collect()}
    assert got == {"K": _lower_median(vals), "J": 5.0}


def test_approx_median_within_bound(spark):
    rng = random.Random(7)
    vals = [float(rng.randint(1, 10 ** 6)) for _ in range(20000)]
    df = spark.createDataFrame([("K", v) for v in vals], "region_code string, demand_mwh double")
    m = clean.positive_median(df, exact=False).first().median_mwh
    ordered = sorted(vals)
    target = math.ceil(len(vals) / 2)
    positions = [i + 1 for i, v in enumerate(ordered) if v == m]
    assert positions and min(abs(p - target) for p in positions) <= math.ceil(len(vals) / 10000)


def test_dedup_is_idempotent_and_order_free(spark):
    b = dirty_day(spark)
    once = clean.dedupe_latest(clean.typed_readings(b))
    twice = clean.dedupe_latest(once)
    shuffled = clean.dedupe_latest(clean.typed_readings(b.orderBy(F.rand(3))))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_flag_counts_sum_to_silver_rows(spark):
    silver = clean.build_silver(dirty_day(spark))
    total = quality.flag_counts(silver).agg(F.sum("hours")).first()[0]
    assert total == silver.count()


def test_scaling_by_power_of_two_keeps_flags(spark):
    rows = [reading(f"2024-02-01T{h:02d}", str(v)) for h, v in
            enumerate([100, 110, 90, 300, 301, 20, 19, 55])]
    scaled = [reading(f"2024-02-01T{h:02d}", str(v * 8)) for h, v in
              enumerate([100, 110, 90, 300, 301, 20, 19, 55])]
    a = [f for _, f in sorted(_flags(clean.build_silver(bronze(spark, rows))).values())]
    b = [f for _, f in sorted(_flags(clean.build_silver(bronze(spark, scaled))).values())]
    assert a == b


def test_quality_reports_on_duplicates_and_renames(spark):
    rows = [reading("2024-02-01T00", "5"), reading("2024-02-01T00", "5"),
            reading("2024-02-01T00", "6", loaded=T1), reading("2024-02-01T01", None),
            reading("2024-02-01T01", None, name="Region One "),
            reading("2024-02-01T02", "4", loaded=T1)]
    b = bronze(spark, rows)
    d = quality.duplicate_deliveries(b).first()
    assert (d.rows, d.hours, d.duplicate_rows, d.exact_repeats, d.conflicting_hours) == (6, 3, 3, 1, 1)
    names = {r.region_name: r.rows for r in quality.region_name_changes(b).collect()}
    assert names == {"Region One": 5, "Region One ": 1}
    lag = quality.ingest_lag_profile(b).first()
    assert (lag.hours_redelivered, lag.hours_late) == (1, 1)
    card = quality.region_quality_scorecard(b, clean.build_silver(b),
                                            quality.hourly_coverage(clean.build_silver(b))).first()
    assert (card.bronze_rows, card.silver_rows, card.duplicates_removed) == (6, 3, 3)
    assert T0 < T1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_shuffles_no_readings(spark):
    readings = clean.typed_readings(dirty_day(spark))
    medians = spark.createDataFrame([("R1", 100.0)], "region_code string, median_mwh double")
    assert "Exchange hashpartitioning" not in _plan(clean.flag_quality(readings, medians))


def test_repeats_are_counted_after_one_shuffle_of_the_rows(spark):
    rows = [reading("2024-02-01T00", "1"), reading("2024-02-01T00", "1"), reading("2024-02-01T00", None),
            # Equal but for which of two columns is null.
            reading("2024-02-01T01", "5", name="x", units=None), reading("2024-02-01T01", "5", name=None, units="x"),
            reading("2024-02-01T02", None), reading("2024-02-01T02", None)]
    counted = quality.duplicate_deliveries(bronze(spark, rows))
    assert [tuple(r) for r in counted.collect()] == [("R1", 7, 3, 4, 2, 1)]
    # One exchange of the rows, and one of a few sums for each region.
    assert _plan(quality.duplicate_deliveries(bronze(spark, rows))).count("Exchange hashpartitioning") == 2


def test_both_versions_of_a_month_come_from_one_pass(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(restatement, "store", lambda df: stored.append(df) or store(df))
    rows = [reading(f"2024-02-01T{h:02}", "100") for h in range(4)] + [
        reading("2024-02-01T00", "130", loaded=T1), reading("2024-02-01T01", "n/a", loaded=T1),
        reading("2024-02-01T09", "90", loaded=T1), reading("2024-03-01T00", "100"), reading("2024-03-01T00", "100", loaded=T1)]
    months = restatement.restated_months(bronze(spark, rows)).collect()
    assert [(r.month_utc.month, r.hours_added, r.hours_removed, r.hours_revised, r.avg_load_before_mw, r.avg_load_after_mw)
            for r in months] == [(2, 1, 1, 1, 100.0, 105.0)]
    assert len(stored) == 1


def test_silver_stores_only_the_columns_asked_for(spark):
    b = dirty_day(spark)
    narrow = clean.build_silver(b, columns=clean.READING_COLUMNS)
    whole = clean.build_silver(b).select(*clean.READING_COLUMNS)
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, whole.collect()))
    stored = {c for f in narrow.inputFiles() for c in spark.read.parquet(f).columns}
    assert stored == set(clean.READING_COLUMNS) - {"quality_flag"}
