"""Landed files read from a real folder, with names that paths encode."""

import os

from loadcurve.sources import landing
from loadcurve.streaming import bronze

NAMES = ["plain", "run 1", "50% +É", "a%20b"]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_lines_of_many_blocks_are_numbered_as_in_the_file(spark, workdir):
    texts = {f"region_demand_{i}.json": "".join(f"line {n} é{'x' * (n % 90)}\r\n" for n in range(count)) + "no newline"
             for i, count in enumerate((9000, 3, 0))}
    for name, text in texts.items():
        write(workdir, name, text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
        rows = landing.read_landing_folder(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in texts.items():
        found = sorted((r.line_no, r.line) for r in rows if r.path.endswith(name))
        assert found == list(enumerate(text.split("\n"), 1))


def test_paths_come_back_as_they_are_named(spark, workdir):
    for name in NAMES:
        write(os.path.join(workdir, name), f"region_demand_{name}.json", '{"value": 1}\n')
    expected = {f"{workdir}/{name}/region_demand_{name}.json" for name in NAMES}
    assert {r.path.removeprefix("file:").replace("//", "/") for r in landing.read_landing_folder(spark, workdir).collect()} == expected
    query = bronze.start_landing_to_bronze(spark, workdir, f"{workdir}-bronze", f"{workdir}-checkpoint")
    query.awaitTermination()
    rows = bronze.read_bronze(spark, f"{workdir}-bronze").collect()
    assert {r._source_file.removeprefix("file:").replace("//", "/") for r in rows} == expected


def test_every_file_of_a_folder_is_listed(spark, workdir):
    texts = {"region_demand_A B.json": "{}\n{}\n", "region_demand_É+.json": "", "manifest.json": "{\n}", "50% .txt": "é\n"}
    for name, text in texts.items():
        write(os.path.join(workdir, "run 1"), name, text)
    os.utime(os.path.join(workdir, "run 1", "region_demand_É+.json"), (1_700_000_000, 1_700_000_000))
    rows = landing.folder_inventory(spark, workdir).collect()
    found = {r.file_name: r for r in rows}
    assert len(rows) == len(texts)
    assert {name: (r.bytes, r.lines, r.region) for name, r in found.items()} == {
        "region_demand_A B.json": (6, 2, "A B"), "region_demand_É+.json": (0, 0, "É+"),
        "manifest.json": (3, 2, None), "50% .txt": (3, 1, None)}
    for name, row in found.items():
        assert abs(row.modified.timestamp() - os.stat(os.path.join(workdir, "run 1", name)).st_mtime) < 0.01
