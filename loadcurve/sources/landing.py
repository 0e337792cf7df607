"""Landed JSON Lines files: inventory, schema profile, quarantine and bronze.

The input is a table of landed lines (path, line_no, line), or a folder read
with :func:`read_landing_folder`.  Only region files, named
``region_demand_<code>.json``, carry records; a run's ``manifest.json`` and
notes sit beside them and are skipped.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions.expressions import decoded_path, file_name
from loadcurve.functions.jsonline import KIND_OBJECT, RECORD_COLUMNS, decode_json_line

# File names that hold records: the glob region_demand_*.json, and the
# stricter form with a non-empty region code.
REGION_FILE_GLOB = r"^region_demand_.*\.json$"
REGION_FILE_CODE = r"^region_demand_(.+)\.json$"
BLANK_LINE = r"^\s*$"

BRONZE_COLUMNS = (*RECORD_COLUMNS, "_rescued_data", "_source_file", "_ingested_at")


def ingest_time(ingested_at: dt.datetime | str | Column | None) -> Column:
    """Load time as a column; None stamps the query's start time.

    Text and datetimes without a zone are UTC, whatever the session's zone.
    """
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at.cast("timestamp")
    if isinstance(ingested_at, str):
        ingested_at = dt.datetime.fromisoformat(ingested_at)
    if ingested_at.tzinfo is None:
        ingested_at = ingested_at.replace(tzinfo=dt.timezone.utc)
    return F.lit(ingested_at.isoformat()).cast("timestamp")


def is_region_file(path: Column | str) -> Column:
    return F.regexp_like(file_name(path), F.lit(REGION_FILE_GLOB))


def region_lines(lines: DataFrame) -> DataFrame:
    """Lines of region files that are not blank after trimming white space."""
    return lines.where(is_region_file("path") & ~F.regexp_like(F.col("line"), F.lit(BLANK_LINE)))


def landing_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: name, line count, bytes (UTF-8, one newline
    per line) and, for region files, the region code."""
    name = file_name("path")
    code = F.regexp_extract(name, REGION_FILE_CODE, 1)
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))
            .select("path", name.alias("file_name"), "lines", "bytes",
                    (code != F.lit("")).alias("is_region_file"),
                    F.when(code != F.lit(""), code).alias("region")))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Region file lines with their decoded struct in column ``_d``."""
    return region_lines(lines).withColumn("_d", decode_json_line("line"))


def bronze_from_lines(lines: DataFrame, ingested_at=None) -> DataFrame:
    """Bronze rows: the seven record fields as text, a rescue column for what
    did not fit, the source file and the load time.

    Keys outside the record, or record keys holding an object, array or
    boolean, are rescued as a JSON object while the other fields are still
    read; a line that is not one JSON object is rescued whole.
    """
    d = decoded_lines(lines)
    return d.select(*(F.col(f"_d.{c}").alias(c) for c in RECORD_COLUMNS),
                    F.col("_d.rescued").alias("_rescued_data"),
                    F.col("path").alias("_source_file"),
                    ingest_time(ingested_at).alias("_ingested_at"))


def landing_schema_profile(lines: DataFrame) -> DataFrame:
    """Which top-level keys arrived with which JSON types, over region files.

    Lines that are not one JSON object count under field NULL, type unparsed.
    """
    d = decoded_lines(lines)
    unparsed = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                                F.lit("unparsed").alias("json_type")))
    fields = F.when(F.col("_d.kind") == F.lit(KIND_OBJECT), F.col("_d.fields")).otherwise(unparsed)
    return (d.select(F.explode(fields).alias("_f"))
            .groupBy(F.col("_f.field").alias("field"), F.col("_f.json_type").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("rows")))


def malformed_landing_lines(lines: DataFrame) -> DataFrame:
    """Region file lines that are not one JSON object, with the reason:
    array, not_object (another JSON value) or invalid_json."""
    d = decoded_lines(lines)
    return (d.where(F.col("_d.kind") != F.lit(KIND_OBJECT))
            .select("path", "line_no", "line", F.col("_d.kind").alias("reason")))


def read_landing_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Like :func:`read_landing_folder`, for the files named ``paths`` only."""
    # Signs that would stand for other names are taken as they are.
    return read_landing_folder(spark, [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in paths])


def read_landing_folder(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read every file under ``folder`` as (path, line_no, line).

    Lines are split on newline only, so a trailing carriage return stays in
    the line as it does in the file.  Line numbers start at 1 in each file.
    A large file is read in blocks by several tasks; a first pass counts the
    lines of each block, and a line's number is its place in the block plus
    the lines of the blocks before.  So no task handles a whole file.
    """
    read = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    blocks = read.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.col("_first") - F.coalesce(F.sum("_lines").over(before), F.lit(0)) - 1)
                           .alias("_shift"))
    return read.join(starts, ["_file", "_block"]).select(
        decoded_path("_file").alias("path"), (F.col("_row") - F.col("_shift")).alias("line_no"), "line")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as (path, bytes, modified), without reading any.

    Names that begin with a dot or an underscore are left out, as Spark
    leaves them out when it reads the folder.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = reader.select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
    # The source skips empty files, though its index of names has them; there, local names begin with "file:///".
    names = spark.createDataFrame([(name.replace("file:///", "file:/", 1),) for name in reader.inputFiles()], "name string")
    empty = names.select(decoded_path("name").alias("path"), "name").join(listed, "path", "left_anti").collect()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rows = []
    for row in empty:
        path = hadoop.Path(spark._jvm.java.net.URI(row.name))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        rows.append((row.path, status.getLen(), status.getModificationTime()))
    return listed.unionByName(spark.createDataFrame(rows, "path string, bytes long, modified long")
                              .withColumn("modified", F.timestamp_millis("modified")))


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of a landing folder: name, lines, bytes, time of change and region code.

    ``lines`` counts line breaks, and a last line without one.
    """
    name = file_name("path")
    code = F.regexp_extract(name, REGION_FILE_CODE, 1)
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .groupBy(decoded_path("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("lines")))
    return landed_files(spark, folder).join(lines, "path", "left").select(
        "path", name.alias("file_name"), F.coalesce("lines", F.lit(0)).alias("lines"), "bytes", "modified",
        (code != "").alias("is_region_file"), F.when(code != "", code).alias("region"))
