"""Stored tables and what readers see while they are replaced."""

import threading

import pytest
from pyspark.sql import functions as F

from loadcurve.sources import tables


def test_readers_see_whole_versions_during_replacements(spark, workdir):
    tables.ensure_database(spark, "switched", workdir)

    def version(number):
        return spark.range(0, 2000, 1, 4).withColumn("version", F.lit(number))

    tables.replace_table(version(0), "switched", "numbers", "It's made up")
    seen, faults, over = [], [], threading.Event()

    def read():
        while not over.is_set():
            try:
                seen.append(tuple(map(tuple, spark.table("switched.numbers").groupBy("version").count().collect())))
            except Exception as error:
                faults.append(error)

    readers = [threading.Thread(target=read) for _ in range(2)]
    for reader in readers:
        reader.start()
    for number in range(1, 11):
        tables.replace_table(version(number), "switched", "numbers", "It's made up")
    over.set()
    for reader in readers:
        reader.join()
    assert not faults and len(set(seen)) > 2
    assert all(len(groups) == 1 and groups[0][1] == 2000 for groups in seen)
    assert tables.table_comment(spark, "switched", "numbers") == "It's made up"


def test_rows_columns_and_comment_are_replaced(spark, workdir):
    tables.ensure_database(spark, "replaced", workdir)
    tables.replace_table(spark.range(3), "replaced", "numbers", "first")
    # From a query that reads the table itself.
    longer = tables.read_table(spark, "replaced", "numbers").union(spark.range(2))
    assert tables.replace_table(longer, "replaced", "numbers", "second").count() == 5
    assert tables.table_comment(spark, "replaced", "numbers") == "second"
    changed = tables.replace_table(spark.range(4).withColumn("name", F.lit("x")), "replaced", "numbers")
    assert changed.columns == ["id", "name"] and changed.count() == 4
    assert not tables.table_comment(spark, "replaced", "numbers")


def test_stopped_replacement_leaves_the_last_version(spark, workdir):
    tables.ensure_database(spark, "stopped", workdir)
    tables.replace_table(spark.range(3), "stopped", "numbers")
    with pytest.raises(Exception, match="made up"):
        tables.replace_table(spark.range(9).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "stopped", "numbers")
    tables.new_version(spark.range(9), "stopped", "numbers")
    assert tables.read_table(spark, "stopped", "numbers").count() == 3
    assert tables.replace_table(spark.range(5), "stopped", "numbers").count() == 5
