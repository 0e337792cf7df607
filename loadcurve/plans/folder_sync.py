"""Bronze kept equal to a landing folder whose files are replaced under the same names.

Each run lists the folder and loads only files that are new or whose size or
time of change differs.  Their rows are written as a load of their own, and a
small stored table, the file list, says which load holds each file's current
rows.  Replacing that table is the one step that changes what readers see, so a
replaced file's old rows, and those of files that left the folder, go at once,
and no row of another file is written again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.session import materialize
from loadcurve.sources import landing, tables

FILES_TABLE = "bronze_files"
FILES_COMMENT = "Region files of the landing folder, and the load that holds the rows of each"
FILES_SCHEMA = "path string, bytes long, modified timestamp, load string, rows long"


def synced_files(spark: SparkSession, database: str) -> DataFrame:
    """``(path, bytes, modified, load, rows)`` of the files that bronze holds."""
    if not tables.table_exists(spark, database, FILES_TABLE):
        return spark.createDataFrame([], FILES_SCHEMA)
    return tables.read_table(spark, database, FILES_TABLE)


def synced_bronze(spark: SparkSession, database: str) -> DataFrame:
    """The bronze rows of all files as they were when last loaded."""
    files = synced_files(spark, database).where("rows > 0").select(F.col("path").alias("_source_file"), "load")
    # A load is a folder; there are as many as runs that found something.
    folders = [row.load for row in files.select("load").distinct().collect()]
    if not folders:
        return landing.bronze_from_lines(spark.createDataFrame([], "path string, line_no long, line string"))
    rows = spark.read.parquet(*folders)
    return rows.join(files, ["_source_file", "load"], "left_semi").select(*landing.BRONZE_COLUMNS)


def reload_changed_files(spark: SparkSession, folder: str, database: str,
                         ingested_at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Bring bronze up to date with ``folder``; return one row per region file in it.

    The result has ``path, status, bytes, modified, rows_before, rows``, where
    ``status`` is "new", "changed" or "unchanged".  Files whose size and time
    of change are as before are not read.
    """
    before = materialize(synced_files(spark, database))
    now = landing.landed_files(spark, folder).where(landing.is_region_file("path"))
    old = before.select("path", F.col("bytes").alias("old_bytes"), F.col("modified").alias("old_modified"), "load",
                        F.col("rows").alias("rows_before"))
    same = (F.col("bytes") == F.col("old_bytes")) & (F.col("modified") == F.col("old_modified"))
    status = F.when(F.col("old_bytes").isNull(), "new").when(same, "unchanged").otherwise("changed")
    files = materialize(now.join(old, "path", "left").withColumn("status", status).select(
        "path", "status", "bytes", "modified", "load", F.coalesce("rows_before", F.lit(0)).alias("rows_before")))

    changed = files.where("status <> 'unchanged'")
    # Names only, which Spark lists on the driver anyway.
    names = [row.path for row in changed.where("bytes > 0").select("path").collect()]
    loaded = spark.createDataFrame([], "path string, rows long")
    load = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/bronze-loads/{os.urandom(8).hex()}"
    if names:
        rows = landing.bronze_from_lines(landing.read_landing_files(spark, names), ingested_at)
        rows.withColumn("load", F.lit(load)).write.parquet(load)
        loaded = spark.read.parquet(load).groupBy(F.col("_source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    files = materialize(files.join(loaded, "path", "left").withColumns({
        "rows": F.when(F.col("status") == "unchanged", F.col("rows_before")).otherwise(F.coalesce("rows", F.lit(0))),
        "load": F.when(F.col("status") == "unchanged", F.col("load")).otherwise(F.lit(load))}))
    gone = before.join(files, "path", "left_anti")
    if not changed.isEmpty() or not gone.isEmpty():
        tables.replace_table(files.select("path", "bytes", "modified", "load", "rows"), database, FILES_TABLE, FILES_COMMENT)
    return files.select("path", "status", "bytes", "modified", "rows_before", "rows")
