"""Decoding of landed lines, checked without Spark and through bronze."""

import json

from pyspark.sql import functions as F

from loadcurve.functions import jsonline
from loadcurve.functions.jsonline import decode_line
from loadcurve.sources import landing

CLEAN = ('{"period": "2025-06-01T00", "respondent": "R1", "respondent-name": "Region One", '
         '"type": "D", "type-name": "Demand", "value": "7810", "value-units": "megawatthours"}')


def test_clean_record_is_not_rescued():
    d = decode_line(CLEAN)
    assert d["kind"] == "object"
    assert d["rescued"] is None
    assert d["respondent_name"] == "Region One"
    assert d["value_units"] == "megawatthours"


def test_number_keeps_its_text():
    d = decode_line(CLEAN.replace('"7810"', "7810.50") + "\r")
    assert d["value"] == "7810.50"
    assert d["rescued"] is None


def test_null_value_fits():
    d = decode_line(CLEAN.replace('"7810"', "null"))
    assert d["value"] is None and d["rescued"] is None


def test_extra_and_wrong_case_keys_are_rescued():
    line = CLEAN.replace('"value": "7810"', '"Value": "7810", "timezone": "Central", "revision": 2')
    d = decode_line(line)
    assert d["value"] is None
    assert d["period"] == "2025-06-01T00"
    assert json.loads(d["rescued"]) == {"Value": "7810", "timezone": "Central", "revision": 2}


def test_value_of_wrong_type_is_rescued():
    d = decode_line(CLEAN.replace('"7810"', '{"amount": 1}'))
    assert d["value"] is None
    assert json.loads(d["rescued"]) == {"value": {"amount": 1}}
    d = decode_line(CLEAN.replace('"7810"', "true"))
    assert json.loads(d["rescued"]) == {"value": True}


def test_malformed_lines_are_rescued_whole():
    truncated = CLEAN[:40] + "\r"
    for line, kind in ((truncated, "invalid_json"), ("[" + CLEAN + "]", "array"),
                       ('"text"', "not_object"), (CLEAN + CLEAN, "invalid_json"),
                       ('{"value": NaN}', "invalid_json")):
        d = decode_line(line)
        assert d["kind"] == kind, line
        assert d["rescued"] == line
        assert d["period"] is None


def test_bronze_skips_blank_lines_and_other_files(spark):
    rows = [("file:/l/run_a/region_demand_R1.json", 1, CLEAN),
            ("file:/l/run_a/region_demand_R1.json", 2, "   \r"),
            ("file:/l/run_a/region_demand_R1.json", 3, ""),
            ("file:/l/run_a/region_demand_R1.json", 4, CLEAN[:30]),
            ("file:/l/run_a/manifest.json", 1, "{"),
            ("file:/l/run_a/notes.txt", 1, "checked")]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    out = landing.bronze_from_lines(lines, "2026-06-16 00:00:00").collect()
    assert len(out) == 2
    assert sorted(r._rescued_data is None for r in out) == [False, True]
    malformed = landing.malformed_landing_lines(lines).collect()
    assert [(r.line_no, r.reason) for r in malformed] == [(4, "invalid_json")]
    profile = {(r.field, r.json_type): r.rows
               for r in landing.landing_schema_profile(lines).collect()}
    assert profile[("value", "string")] == 1
    assert profile[(None, "unparsed")] == 1
    inventory = {r.file_name: r for r in landing.landing_inventory(lines).collect()}
    assert inventory["region_demand_R1.json"].region == "R1"
    assert inventory["manifest.json"].is_region_file is False
    assert inventory["notes.txt"].bytes == len("checked") + 1


def test_values_that_no_text_column_can_hold_are_rescued_whole(spark):
    half_pair = '{"period": "2025-01-01T00", "value": "\\ud83d"}'
    odd_key = '{"period": "2025-01-01T00", "\\ud83d": 1}'
    deep = '{"period": "2025-01-01T00", "extra": ' + "[" * 900 + "]" * 900 + "}"
    lines = [("/run/region_demand_R1.json", i, line) for i, line in enumerate([half_pair, odd_key, deep])]
    rows = landing.bronze_from_lines(spark.createDataFrame(lines, "path string, line_no long, line string"), "2025-01-02")
    got = [r._rescued_data for r in rows.collect()]
    assert got[:2] == [half_pair, odd_key] and "[[[" in got[2]
    assert landing.landing_schema_profile(spark.createDataFrame(lines, "path string, line_no long, line string")).count() > 0


def test_load_time_is_utc_in_any_session(spark):
    lines = spark.createDataFrame([("/run/region_demand_R1.json", 1, "{}")], "path string, line_no long, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = landing.bronze_from_lines(lines, "2026-06-16 00:00:00").selectExpr("unix_seconds(_ingested_at)").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == 1781568000


# Broken and unusual lines, made up for the test.
UNUSUAL = [
    CLEAN, CLEAN + "\r", "  " + CLEAN + " \t", CLEAN.replace(": ", ":"), CLEAN + CLEAN, CLEAN[:-1], CLEAN[:-1] + ",}", "{}", "{,}",
    CLEAN.replace('"7810"', "-0.50e+7"), CLEAN.replace('"7810"', "007"), CLEAN.replace('"7810"', "1."), CLEAN.replace('"7810"', "NaN"),
    CLEAN.replace("Region One", r"Qu\u00e9bec \"A\" \\ \/ \n: \"value\": \"9\","), CLEAN.replace("Region One", r"\ud83d\ude00"),
    CLEAN.replace("Region One", r"\ud83d half"), CLEAN.replace("Region One", r"\x41"), CLEAN.replace("Region One", "tab\there"),
    CLEAN.replace("Region One", "É 日本 🙂"), CLEAN.replace("Region One", ""), CLEAN.replace('"Region One"', "true"),
    CLEAN.replace('"period"', '"Period"'), CLEAN.replace('"value": "7810", ', ""), '{"value": 1, "value": 2}', '{"value": "a", "period": "b"}',
    '{"value": "period", "value-units": null}', '{"value": "null"}', '{"value": "\\u0000"}', "[1]", "null", '"text"', "", "\ufeff" + CLEAN,
    CLEAN.replace("Region One", r"\n" * 20_000), CLEAN.replace("Region One", "x" * 200_000)]


def test_flat_records_decode_alike_with_and_without_python(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate([*UNUSUAL, None])], "i int, line string")
    decoded = {r.i: r.d.asDict(recursive=True) for r in lines.select("i", jsonline.decode_json_line("line").alias("d")).collect()}
    for i, line in enumerate([*UNUSUAL, None]):
        assert decoded[i] == decode_line(line), (line or "")[:300]
    flat = [UNUSUAL[r.i] for r in lines.where(jsonline.is_flat_record(F.col("line"))).collect()]
    assert CLEAN in flat and CLEAN.replace("Region One", "É 日本 🙂") in flat and len(flat) > 10


def test_stored_lines_decode_alike_and_rarely_need_python(spark, data_root):
    odd = landing.region_lines(spark.read.parquet(str(data_root / "odd" / "landing_lines.parquet")))
    for r in odd.select("line", jsonline.decode_json_line("line").alias("d")).collect():
        assert r.d.asDict(recursive=True) == decode_line(r.line)
    lines = landing.region_lines(spark.read.parquet(str(data_root / "sf0.1" / "landing_lines.parquet")))
    assert lines.where(~jsonline.is_flat_record(F.col("line"))).count() < 0.05 * lines.count()
