"""Merges, streams and the layered job give the same tables as a full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from builders import T0, T1, bronze, dirty_day, reading
from loadcurve.operators import clean, rollup
from loadcurve.plans import layers, reports
from loadcurve.sources import landing
from loadcurve.streaming import bronze as bronze_stream
from loadcurve.streaming import daily as daily_stream
from loadcurve.streaming import latest as latest_stream


def _late_rows(spark):
    rows = [reading("2024-02-01T01", "120", loaded=T1),
            reading("2024-02-01T07", "95", loaded=T1),
            reading("2024-02-01T00", "80", loaded=T0, source="file:/landing/run_0/x.json"),
            reading("2024-02-01T03", "100", region="R2", loaded=T1)]
    return bronze(spark, rows)


def _stream_dir(spark, workdir, frames):
    src = os.path.join(workdir, "in")
    for i, df in enumerate(frames):
        df.write.parquet(os.path.join(src, f"part{i}"))
    return (spark.readStream.schema(frames[0].schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(src))


def test_stream_latest_and_daily(spark, workdir):
    first, late = dirty_day(spark), _late_rows(spark)
    everything = first.unionByName(late)
    stream = _stream_dir(spark, workdir, [late, first])
    q = latest_stream.start_latest_readings(stream, os.path.join(workdir, "latest"),
                                            os.path.join(workdir, "ck1"))
    q.awaitTermination()
    assert (compare.spark_rows(latest_stream.current_readings(spark, os.path.join(workdir, "latest")))
            == compare.spark_rows(clean.dedupe_latest(clean.typed_readings(everything))))
    stream = _stream_dir(spark, os.path.join(workdir, "d"), [first, late])
    q = daily_stream.start_daily_rollup(stream, os.path.join(workdir, "daily"),
                                        os.path.join(workdir, "ck2"))
    q.awaitTermination()
    got = compare.spark_rows(daily_stream.current_daily(spark, os.path.join(workdir, "daily")))
    want = compare.spark_rows(rollup.daily_rollup(clean.usable_readings(clean.build_silver(everything))))
    assert got == want


LINE = ('{{"period": "2025-06-01T{h:02d}", "respondent": "{r}", "respondent-name": "Region", '
        '"type": "D", "type-name": "Demand", "value": {v}, "value-units": "megawatthours"}}')


def _write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    staging = os.path.join(folder, "." + name)
    with open(staging, "w", encoding="utf-8", newline="") as f:
        f.write("".join(x + "\n" for x in lines))
    os.replace(staging, os.path.join(folder, name))


def test_stream_bronze_loads_each_file_once(spark, workdir):
    landing_dir = os.path.join(workdir, "landing")
    run = os.path.join(landing_dir, "run_a")
    _write_file(run, "region_demand_R1.json", [LINE.format(h=h, r="R1", v=h) for h in range(3)]
                + ["", '{"period": "2025-06-01T05"\r'])
    _write_file(run, "manifest.json", ["{", "}"])
    out, ck = os.path.join(workdir, "bronze"), os.path.join(workdir, "ck")
    bronze_stream.start_landing_to_bronze(spark, landing_dir, out, ck).awaitTermination()
    _write_file(run, "region_demand_R2.json", [LINE.format(h=1, r="R2", v='"7"')])
    bronze_stream.start_landing_to_bronze(spark, landing_dir, out, ck).awaitTermination()
    bronze_stream.start_landing_to_bronze(spark, landing_dir, out, ck).awaitTermination()
    rows = bronze_stream.read_bronze(spark, out)
    assert rows.count() == 5
    per_file = {r[0].rsplit("/", 1)[-1]: r[1] for r in
                rows.groupBy("_source_file").agg(F.countDistinct("_ingested_at")).collect()}
    assert per_file == {"region_demand_R1.json": 1, "region_demand_R2.json": 1}
    times = {r[0].rsplit("/", 1)[-1]: r[1] for r in
             rows.groupBy("_source_file").agg(F.min("_ingested_at")).collect()}
    assert times["region_demand_R1.json"] <= times["region_demand_R2.json"]
    assert rows.where(F.col("_rescued_data").isNotNull()).count() == 1


def test_layers_resume_equals_full_run(spark, workdir):
    lines = spark.createDataFrame(
        [(f"file:/l/run_a/region_demand_{r}.json", h + 1, LINE.format(h=h, r=r, v=100 + h))
         for r in ("R1", "US48") for h in range(24)],
        "path string, line_no bigint, line string")
    full = layers.run_layers(spark, "lc_full", run_tag="t", lines=lines,
                             ingested_at="2026-06-16 00:00:00", as_of="2026-06-16",
                             location=os.path.join(workdir, "full"), min_hours=2)
    counts = dict((r.table_name, r.rows) for r in full.collect())
    assert counts["bronze_region_demand"] == 48 and counts["silver_hourly_demand"] == 48
    layers.run_layers(spark, "lc_part", run_tag="t", lines=lines, ingested_at="2026-06-16 00:00:00",
                      as_of="2026-06-16", location=os.path.join(workdir, "part"),
                      min_hours=2, stop_after="daily")
    assert layers.first_unwritten_layer(spark, "lc_part", "t") == "monthly"
    resumed = layers.run_layers(spark, "lc_part", run_tag="t", lines=lines, start="auto",
                                ingested_at="2026-06-16 00:00:00", as_of="2026-06-16",
                                location=os.path.join(workdir, "part"), min_hours=2)
    assert dict((r.table_name, r.rows) for r in resumed.collect()) == counts
    a = spark.table("lc_full.gold_region_daily").collect()
    b = spark.table("lc_part.gold_region_daily").collect()
    assert sorted(a) == sorted(b)
    assert landing.bronze_from_lines(lines).count() == 48


def test_stream_takes_files_dated_long_before_others(spark, workdir):
    landing_dir, out, ck = (os.path.join(workdir, x) for x in ("landing", "bronze", "ck"))
    _write_file(landing_dir, "region_demand_R1.json", [LINE.format(h=1, r="R1", v=1)])
    bronze_stream.start_landing_to_bronze(spark, landing_dir, out, ck).awaitTermination()
    _write_file(landing_dir, "region_demand_R2.json", [LINE.format(h=1, r="R2", v=1)])
    past = os.path.getmtime(os.path.join(landing_dir, "region_demand_R1.json")) - 30 * 86400
    os.utime(os.path.join(landing_dir, "region_demand_R2.json"), (past, past))
    bronze_stream.start_landing_to_bronze(spark, landing_dir, out, ck).awaitTermination()
    assert bronze_stream.read_bronze(spark, out).count() == 2


def test_reports_over_a_table_of_many_files_and_loads_an_hour_apart(spark, workdir):
    # In New York, 5:30 and 6:30 UTC on this day are both 1:30 on the clock.
    loads = [dt.datetime(2025, 11, 2, hour, 30, tzinfo=dt.timezone.utc) for hour in (4, 5, 6)]
    rows = [reading("2025-11-01T00", str(value), loaded=load) for value, load in zip((1, 2, 3), loads)]
    rows += [reading("2025-11-01T01", "2", loaded=loads[1]), reading("2025-11-01T02", "3", loaded=loads[2])]
    bronze(spark, rows).repartition(3).write.parquet(os.path.join(workdir, "grid_readings.parquet"))
    want = {1: "3", 2: "2", 3: "3"}

    def values(df):
        return {i + 1: r.demand_raw for i, r in enumerate(df.orderBy("hour_utc").collect())}

    assert values(reports.upsert_silver_hours(spark, workdir)) == want
    assert values(reports.upsert_silver_hours(spark, workdir, cutoff=loads[1])) == want
    assert values(reports.stream_latest_readings(spark, workdir)) == want


def test_day_without_usable_hours_leaves_the_daily_table(spark, workdir):
    first = [reading("2024-01-01T00", "100"), reading("2024-01-02T00", "100"), reading("2024-02-01T00", "100")]
    late = [reading("2024-01-02T00", None, loaded=T1)]
    stream = _stream_dir(spark, workdir, [bronze(spark, rows) for rows in (first, late)])
    root = os.path.join(workdir, "daily")
    assert daily_stream.current_daily(spark, root).count() == 0
    # The second start finds nothing new and changes nothing.
    for _ in range(2):
        daily_stream.start_daily_rollup(stream, root, os.path.join(workdir, "ck")).awaitTermination()
    days = sorted(str(row.day_utc) for row in daily_stream.current_daily(spark, root).collect())
    assert days == ["2024-01-01", "2024-02-01"]
